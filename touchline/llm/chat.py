"""Chat template formatting with round-trip validation.

Each turn is rendered, parsed back and compared with its source. On a mismatch, the conflicting
control strings are escaped and the turn is retried. Content that causes no conflict, such as most
backslashes, is left unchanged. A turn ends at its closing delimiter regardless of what follows,
so turns that round-trip individually also round-trip in any sequence.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.llm.arrays import null_to_empty, split_batch, row_udf

_PART_CHARS = 1 << 20
_SECTION_TURNS = 1024
_ROWS_PER_BATCH = 64

Span = tuple[int, int]


class TranscriptParseError(ValueError):
    """Raised when text cannot be parsed as a sequence of turns."""


class Turn(NamedTuple):
    """The speaker role and message text of one conversation turn."""

    role: str
    text: str


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``opening``, role, ``separator``, text and ``closing``.

    The ``escape`` character escapes only itself and the first character of a delimiter.
    Anywhere else it is a literal.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"
    escape: str = "\\"

    def __post_init__(self) -> None:
        delimiters = (self.opening, self.separator, self.closing)
        if len(self.escape) != 1 or any(
            not delim or self.escape in delim for delim in delimiters
        ):
            raise ValueError("The escape must be one character that no mark contains")
        if sum(
            delim.startswith(other) for delim in delimiters for other in delimiters
        ) > len(delimiters):
            raise ValueError("No mark may begin with another one")

    @cached_property
    def _initials(self) -> set[str]:
        return {self.escape, self.opening[0], self.separator[0], self.closing[0]}

    @cached_property
    def _escaped(self) -> re.Pattern[str]:
        return re.compile(
            f"{re.escape(self.escape)}({_build_alternation(self._initials)})"
        )

    @cached_property
    def _tokens_before(self) -> dict[str, re.Pattern[str]]:
        """Patterns matching a field's escape sequences and delimiters, keyed by its terminator."""
        return {
            terminator: re.compile(
                f"{self._escaped.pattern}|{_build_alternation({self.opening, self.closing, terminator})}"
            )
            for terminator in (self.separator, self.closing)
        }

    def unescape(self, escaped: str) -> str:
        """Return the original content of an escaped role or text."""
        return self._escaped.sub(r"\1", escaped)

    def parse(self, formatted: str) -> list[Turn]:
        """Parse turns in one left-to-right pass. Raise ``TranscriptParseError`` on malformed input."""
        turns, position = [], 0
        while position < len(formatted):
            if not formatted.startswith(self.opening, position):
                raise TranscriptParseError(f"Expected {self.opening!r} at {position}")
            role, position = self._field(
                formatted, position + len(self.opening), self.separator
            )
            text, position = self._field(formatted, position, self.closing)
            turns.append(Turn(role, text))
        return turns

    def _field(self, formatted: str, start: int, terminator: str) -> tuple[str, int]:
        """Parse the field at ``start`` and return its content and the offset after ``terminator``."""
        tokens = self._tokens_before[terminator].finditer(formatted, start)
        delimiter = next((token for token in tokens if token[1] is None), None)
        if delimiter is None or delimiter[0] != terminator:
            raise TranscriptParseError(
                f"Expected {terminator!r} to end the field at {start}"
            )
        return self.unescape(formatted[start : delimiter.start()]), delimiter.end()

    def render(self, role: str, text: str) -> tuple[str, int, int]:
        """Render and round-trip check a turn, returning it with its text's start and end offsets."""
        header = self.opening + self._written(role, self.separator) + self.separator
        body = self._written(text, self.closing)
        formatted = header + body + self.closing
        if self.parse(formatted) != [Turn(role, text)]:
            raise TranscriptParseError(
                f"The template cannot express a turn of {role!r}"
            )
        return formatted, len(header), len(header) + len(body)

    def _written(self, content: str, terminator: str) -> str:
        """Apply progressively broader escaping to ``content`` until it round-trips."""
        delimiters = {self.opening, self.closing, terminator}
        escape_sequences = {self.escape + char for char in self._initials}
        escaped = content
        for conflicts in (
            delimiters | escape_sequences,
            delimiters | {self.escape},
            self._initials,
        ):
            if self._recovers(escaped, content, terminator):
                break
            escaped = re.sub(
                f"(?={_build_alternation(conflicts)})", lambda _: self.escape, content
            )
        return escaped

    def _recovers(self, escaped: str, content: str, terminator: str) -> bool:
        try:
            return self._field(escaped + terminator, 0, terminator) == (
                content,
                len(escaped) + len(terminator),
            )
        except TranscriptParseError:
            return False


def _build_alternation(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, sorted(strings)))


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` independently, without a shuffle.

    Returns ``conv_id``, ``turn``, ``formatted`` and ``loss_span``. The span, in code points, covers
    the text of ``trained_role`` turns and is null for other roles. A null role or text is treated
    as empty, duplicate rows are preserved, and other columns are ignored.
    """
    render_udf = row_udf(template.render, "formatted string, start long, end long")
    rendered = render_udf(null_to_empty("role"), null_to_empty("text")).alias(
        "rendered"
    )
    span = F.when(
        F.col("role") == trained_role, F.struct("rendered.start", "rendered.end")
    )
    return turns.select("conv_id", "turn", "role", rendered).select(
        "conv_id", "turn", "rendered.formatted", span.alias("loss_span")
    )


def build_transcripts(
    formatted_turns: DataFrame, part_chars: int = _PART_CHARS
) -> DataFrame:
    """Concatenate ``format_turns`` output into each conversation's ``text`` and ``loss_spans``.

    Turns are sorted by ``turn`` (nulls last), then by formatted text. Rows with a null ``conv_id``
    form one conversation. Very large conversations are split so that no task receives or buffers
    one whole: each range of 1,024 turn numbers is a ``section``, within which a new ``part``
    starts once the current one reaches ``part_chars``.
    """

    def enumerate_parts(turns: Iterable[dict]) -> Iterator[tuple]:
        for part_index, (text, spans) in enumerate(_parts(turns, part_chars)):
            yield part_index, text, spans

    result_ddl = (
        "part long, text string, loss_spans array<struct<start: long, end: long>>"
    )
    sections = formatted_turns.withColumn(
        "section", F.expr(f"turn DIV {_SECTION_TURNS}")
    )
    return _map_sorted_turns(
        sections, ["conv_id", "section"], enumerate_parts, result_ddl
    )


def parse_and_hash_transcripts(
    formatted_turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each conversation's transcript and hash the content used for training.

    ``turns_sha256`` covers the role and text of all ``n_turns`` turns, each followed by a newline.
    ``loss_sha256`` covers the ``loss_chars`` unescaped code points selected by the loss mask.
    Partial SHA-256 hashes cannot be merged, so each conversation streams through a single task.
    """

    def compute_digests(turns: Iterable[dict]) -> Iterator[tuple]:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for text, spans in _parts(turns, _PART_CHARS):
            parsed = template.parse(text)
            loss_text = "".join(
                template.unescape(text[start:end]) for start, end in spans
            )
            turns_hash.update(
                "".join(f"{turn.role}\n{turn.text}\n" for turn in parsed).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(parsed)
            loss_chars += len(loss_text)
            formatted_chars += len(text)
        yield n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    digest_ddl = (
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string"
    )
    return _map_sorted_turns(
        formatted_turns,
        ["conv_id"],
        compute_digests,
        f"{digest_ddl}, formatted_chars long",
    )


def _parts(turns: Iterable[dict], part_chars: int) -> Iterator[tuple[str, list[Span]]]:
    texts, spans, length = [], [], 0
    for turn in turns:
        if length >= part_chars:
            yield "".join(texts), spans
            texts, spans, length = [], [], 0
        if span := turn["loss_span"]:
            spans.append((length + span["start"], length + span["end"]))
        texts.append(turn["formatted"])
        length += len(turn["formatted"])
    yield "".join(texts), spans


def _map_sorted_turns(
    formatted_turns: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterable[dict]], Iterator[tuple]],
    result_ddl: str,
) -> DataFrame:
    """Stream each group's sorted turns through ``func``, which yields the ``result_ddl`` columns."""
    schema = StructType(
        [
            *(formatted_turns.schema[key] for key in keys),
            *StructType.fromDDL(result_ddl),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        turns = (
            row
            for batch in batches
            for chunk in split_batch(batch)
            for row in chunk.to_pylist()
        )
        rows = []
        for key, group_turns in groupby(
            turns, lambda turn: [turn[name] for name in keys]
        ):
            for result in func(group_turns):
                rows.append(dict(zip(arrow_schema.names, (*key, *result))))
                if len(rows) == _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows = []
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return (
        formatted_turns.repartition(*keys)
        .sortWithinPartitions(*keys, F.asc_nulls_last("turn"), "formatted")
        .select(*keys, "formatted", "loss_span")
        .mapInArrow(process_partition, schema)
    )
