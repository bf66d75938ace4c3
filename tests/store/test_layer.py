from pathlib import Path

import pytest

from tests.helpers import FakeTableReader, create_df, rows
from touchline.store.constraints import ConstraintViolation, find_violations
from touchline.store.layer import ConcurrentPublishError, Layer
from touchline.store.table import Table

PARENT_TABLE = Table("parents", {"id": "int not null"}, unique=(("id",),))
CHILD_TABLE = Table(
    "children",
    {"parent_id": "int", "kind": "string not null"},
    unique=(("parent_id", "kind"),),
    checks=("kind IN ('a', 'b')",),
    foreign_keys={"parent_id": (PARENT_TABLE, "id")},
)


@pytest.fixture
def layer(spark, tmp_path):
    layer = Layer(spark, str(tmp_path / "a layer"))
    with layer.publish() as draft:
        draft.replace(PARENT_TABLE, create_df(spark, PARENT_TABLE.schema, [(1,)]))
    return layer


def test_writes_are_not_visible_until_published(spark, layer):
    before_publish = layer.read(PARENT_TABLE)
    with layer.publish() as draft:
        draft.append(PARENT_TABLE, create_df(spark, PARENT_TABLE.schema, [(2,)]))
        draft.notes["step"] = 2
        assert rows(draft.read(PARENT_TABLE)) == [(1,), (2,)]
        assert rows(layer.read(PARENT_TABLE)) == [(1,)]

    assert rows(layer.read(PARENT_TABLE)) == [(1,), (2,)]
    assert layer.snapshot().notes == {"step": 2}
    assert rows(before_publish) == rows(layer.snapshot(1).read(PARENT_TABLE)) == [(1,)]


def test_error_rolls_back_publish_without_orphan_files(spark, layer):
    with pytest.raises(ZeroDivisionError), layer.publish() as draft:
        draft.replace(PARENT_TABLE, create_df(spark, PARENT_TABLE.schema, [(2,)]))
        raise ZeroDivisionError
    assert rows(layer.read(PARENT_TABLE)) == [(1,)]
    assert layer.unused_parts() == []


def test_constraint_violation_aborts_publish(spark, layer):
    raises_violation = pytest.raises(
        ConstraintViolation, match=r"parents\(id\) unknown"
    )
    with raises_violation, layer.publish() as draft:
        draft.replace(
            CHILD_TABLE, create_df(spark, CHILD_TABLE.schema, [(1, "a"), (9, "a")])
        )
    assert not layer.snapshot().has(CHILD_TABLE)


def test_foreign_key_can_reference_existing_and_appended_rows(spark, layer):
    with layer.publish() as draft:
        draft.append(PARENT_TABLE, create_df(spark, PARENT_TABLE.schema, [(2,)]))
        draft.append(
            CHILD_TABLE, create_df(spark, CHILD_TABLE.schema, [(1, "a"), (2, "a")])
        )
    assert rows(layer.read(CHILD_TABLE)) == [(1, "a"), (2, "a")]


def test_all_constraint_types_are_checked(spark):
    child_rows = [
        (1, "a"),
        (1, "a"),
        (1, "x"),
        (1, None),
        (9, "a"),
        (9, "b"),
        (None, "a"),
    ]
    reader = FakeTableReader(
        spark, {PARENT_TABLE: [(1,), (2,)], CHILD_TABLE: child_rows}
    )
    assert rows(find_violations({CHILD_TABLE: reader.read(CHILD_TABLE)}, reader)) == [
        ("children(parent_id, kind)", ("1", "a"), "repeated", 2),
        ("children: kind IN ('a', 'b')", (), "broken", 1),
        ("children: kind IS NOT NULL", (), "broken", 1),
        ("parents(id)", ("9",), "unknown", 2),
    ]


def test_concurrent_publish_fails_for_slower_writer(layer):
    with pytest.raises(ConcurrentPublishError), layer.publish() as slow_draft:
        slow_draft.notes["writer"] = "slower"
        with layer.publish() as fast_draft:
            fast_draft.notes["writer"] = "faster"
    assert layer.snapshot().notes == {"writer": "faster"}


def test_finds_latest_version_when_early_manifests_are_missing(spark, layer):
    for version in (2, 3):
        with layer.publish() as draft:
            draft.notes["version"] = version
    Path(layer.folder.path, "_manifests", "00000001.json").unlink()

    assert layer.snapshot().notes == {"version": 3}
    with layer.publish():
        pass
    assert layer.version() == 4


def test_missing_table_reads_as_empty_with_declared_schema(layer):
    assert layer.read(CHILD_TABLE).dtypes == [("parent_id", "int"), ("kind", "string")]
    assert rows(layer.read(CHILD_TABLE)) == []


def test_drop_deletes_only_files_written_by_the_same_run(spark, layer, tmp_path):
    external_path = str(tmp_path / "given files")
    create_df(spark, PARENT_TABLE.schema, [(3,)]).write.parquet(external_path)
    (existing_part,) = layer.snapshot().parts(PARENT_TABLE)

    reopened_layer = Layer(spark, layer.folder.path)
    with reopened_layer.publish() as draft:
        draft.attach(PARENT_TABLE, external_path)
        draft.attach(PARENT_TABLE, external_path)
        draft.append(PARENT_TABLE, create_df(spark, PARENT_TABLE.schema, [(2,)]))
    assert rows(reopened_layer.read(PARENT_TABLE)) == [(1,), (2,), (3,)]
    reopened_layer.drop()
    reopened_layer.drop()

    assert not reopened_layer.snapshot().has(PARENT_TABLE)
    assert reopened_layer.unused_parts() == [
        str(Path(layer.folder.path, existing_part))
    ]
    assert rows(spark.read.parquet(external_path)) == [(3,)]
