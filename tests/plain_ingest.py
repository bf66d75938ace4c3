"""Pure Python reference implementation of feed and page parsing, used to verify the Spark jobs."""

from __future__ import annotations

import html
import json
import re

import pyarrow.parquet as pq


def _read_records(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def _parse_match_id(document) -> int | None:
    raw_id = document.get("id") if isinstance(document, dict) else None
    return int(raw_id) if re.fullmatch("-?[0-9]+", str(raw_id)) else None


def _parse_response(response: dict) -> list | str:
    if response["http_status"] != 200:
        return "http_error"
    if response["season"].strip(" ") not in ("2023", "2024", "2025"):
        return "other_season"
    try:
        body = json.loads(response["body"] or "")
    except ValueError:
        return "bad_json"
    matches = body.get("matches") if isinstance(body, dict) else None
    return matches if matches and isinstance(matches, list) else "no_matches"


def parse_feed_rows(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    """Return the match rows, with parsed payloads, and the ingestion failures."""
    rows, failures = [], []
    for response in _read_records(data_dir, "match_responses"):
        response_id, parsed = response["response_id"], _parse_response(response)
        if isinstance(parsed, str):
            failures.append(
                ("match_responses", response_id, response["http_status"], parsed)
            )
            continue
        request = response["competition"], response["season"].strip(" ")
        rows += [
            (response_id, n, *request, doc, _parse_match_id(doc))
            for n, doc in enumerate(parsed, start=1)
        ]
    return sorted(rows, key=lambda row: row[:2]), failures


def with_parsed_payloads(rows: list[tuple]) -> list[tuple]:
    return [(*row[:4], json.loads(row[4]), row[5]) for row in rows]


def _extract_table_cells(page: str) -> list[list[str]] | None:
    page = re.sub(r"(?s)<!--.*?-->", "<i>", page)
    for classes, table in re.findall(
        r"""(?s)<table class=["'](.*?)["']>(.*?)</table>""", page
    ):
        if "wikitable" in classes.split():
            rows = re.findall(r"(?s)<tr>(.*?)</tr>", table)
            return [
                [
                    *map(
                        _extract_cell_text,
                        re.findall(r"(?is)<t[dh]\b.*?>(.*?)</t[dh]>", r),
                    )
                ]
                for r in rows
            ]
    return None


def _extract_cell_text(cell: str) -> str:
    return "".join(
        html.unescape(text).strip() for text in re.split('<(?:"[^"]*"|[^>"])*>', cell)
    )


def _parse_stadium_page(page: dict, fixes: dict[str, str]) -> list[tuple] | str:
    if page["http_status"] != 200:
        return "http_error"
    table = _extract_table_cells(page["html"] or "")
    if table is None:
        return "no_table"
    stadiums = []
    for row_index, cells in enumerate(table):
        if (
            row_index
            and len(cells) > 6
            and cells[0]
            and not re.search(r"(?i)^$|n/a|\[nb", cells[2])
        ):
            stadium, _, club, _, opened, closed, raw_capacity = cells[:7]
            capacity = re.sub(r"†+$|\[.*", "", raw_capacity.replace(",", ""))
            stadiums.append(
                (row_index, fixes.get(club, club), stadium, capacity, opened, closed)
            )
    return stadiums or "no_rows"


def parse_stadium_rows(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    """Return the cleaned stadium rows and the ingestion failures."""
    fixes = {
        fix["wrong_name"]: fix["fixed_name"]
        for fix in _read_records(data_dir, "club_name_fixes")
    }
    rows, failures = [], []
    for page in _read_records(data_dir, "stadium_pages"):
        parsed = _parse_stadium_page(page, fixes)
        if isinstance(parsed, str):
            failures.append(
                ("stadium_pages", page["page_id"], page["http_status"], parsed)
            )
        else:
            rows += [(page["page_id"], *stadium) for stadium in parsed]
    return rows, failures
