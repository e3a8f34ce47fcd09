"""Tests for file and table round trips and for incrementally written batch tables."""

import itertools
import math
from pathlib import Path

import pytest

from claimlens import schema as S
from claimlens.functions.csv_lines import BYTE_ORDER_MARK
from claimlens.scratch import materialize, scratch_path, scratch_scope
from claimlens.session import run_concurrently, create_local_df, temporary_settings
from claimlens.sources import exports, files
from claimlens.sources.batches import (
    BatchTable,
    ReversibleClaims,
    sum_by_key,
    keep_latest,
)
from claimlens.sources.locations import (
    CsvFiles,
    resolve_location,
    read_stage_csv,
    write_stage_csv,
)
from claimlens.sources.monthly import MonthlyClaims
from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.support import row_multiset, day, make_typed_claims, values

# A synthetic claim, formatted as one line of an export file.
LINE = "00A1,007,0X,20090101,2009-01-03,1e3,NULL,01,02,,2,014,V1,0389, "


@pytest.mark.parametrize("header", [True, False])
def test_csv_round_trip_is_lossless(spark, tmp_path, header):
    strings = [
        *EDGE_CASE_STRINGS,
        f"{BYTE_ORDER_MARK}a",
        "\0",
        "a\0b",
        "\n",
        " \n ",
        "x" * 200_000,
    ]
    numbers = itertools.cycle(
        [0.1 + 0.2, 5e-324, 1.7976931348623157e308, math.inf, None]
    )
    records = list(zip(strings, numbers, strings))
    df = create_local_df(spark, records, "a string, b double, c string").repartition(
        len(strings)
    )
    assert row_multiset(
        CsvFiles(str(tmp_path / "t.csv"), header).replace(df)
    ) == row_multiset(df)


def test_stage_csv_overwrites_previous_output_and_uses_declared_schema(spark, tmp_path):
    path = str(tmp_path / "stage.csv")
    write_stage_csv(spark.range(50).repartition(4), path)
    claims_df = make_typed_claims(
        spark, clm_drg_cd=["007", ""], clm_pmt_amt=[1.5, math.nan]
    )
    write_stage_csv(claims_df, path)
    stored_df = read_stage_csv(spark, path)
    assert stored_df.dtypes == claims_df.dtypes
    assert row_multiset(stored_df, S.DRG, S.PAYMENT) == {
        ("007", 1.5): 1,
        (None, None): 1,
    }


@pytest.mark.parametrize("place", ["{}/t", "{}/t.csv", "table:replaced"])
def test_replace_overwrites_existing_data_and_schema(spark, tmp_path, place):
    location = resolve_location(place.format(tmp_path))
    assert not location.exists(spark)
    location.replace(spark.range(9))
    location.replace(create_local_df(spark, [("007",)], "CLM_ID string"))
    assert location.exists(spark)
    assert [row.asDict() for row in location.read(spark).collect()] == [
        {"clm_id": "007"}
    ]


@pytest.mark.parametrize("place", ["{}", "{}/claims.csv"])
def test_replace_refuses_to_overwrite_non_output_files(spark, tmp_path, place):
    (tmp_path / "claims.csv").write_text(LINE)
    with pytest.raises(FileExistsError):
        resolve_location(place.format(tmp_path)).replace(spark.range(1))
    assert (tmp_path / "claims.csv").read_text() == LINE


@pytest.mark.parametrize("name", ["claims 100%", "claims.csv"])
def test_replace_refuses_to_overwrite_source_table(spark, tmp_path, name):
    location = resolve_location(f"{tmp_path}/{name}/")
    stored_df = location.replace(spark.range(3))
    with pytest.raises(FileExistsError, match="read from it"):
        location.replace(stored_df.filter("id > 0"))
    assert location.read(spark).count() == 3
    for _ in range(2):
        assert resolve_location(f"{tmp_path}/claims").replace(stored_df).count() == 3


@pytest.mark.parametrize(
    "heading", ["", BYTE_ORDER_MARK + ",".join(S.EXPORT_COLUMNS).upper()]
)
def test_read_export_handles_optional_header(spark, tmp_path, heading):
    path = tmp_path / "export.csv"
    path.write_bytes(f"{heading}\r\n{LINE}\r\n".removeprefix("\r\n").encode())
    (claim,) = exports.read_export(spark, str(path)).collect()
    assert claim[:7] == ("00A1", "007", "0X", day(0), day(2), 1000.0, None)
    assert claim[7:] == ("01", "02", None, 2.0, "014", "V1", "0389", None)


@pytest.mark.parametrize("headed", ["a", "b"])
def test_read_export_keeps_all_claims_when_only_some_files_have_headers(
    spark, tmp_path, headed
):
    export_dir = tmp_path / "exports.csv"
    export_dir.mkdir()
    for name, n_claims in (("a", 3), ("b", 14)):
        lines = [",".join(S.EXPORT_COLUMNS)] * (name == headed) + [LINE] * n_claims
        (export_dir / name).write_text("\n".join(lines))
    assert row_multiset(exports.read_export(spark, str(export_dir)), S.CLAIM_ID) == {
        ("007",): 17
    }
    (export_dir / headed).write_text(f"{','.join(S.EXPORT_COLUMNS[::-1])}\n{LINE}")
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        exports.read_export(spark, str(export_dir))


@pytest.mark.parametrize("header", [True, False])
def test_read_export_preserves_quoted_line_break_in_first_record(
    spark, tmp_path, header
):
    claims_df = make_typed_claims(
        spark, icd9_dgns_cd_1=["line one\r\nline two", "a\nb", "0389"]
    )
    export = CsvFiles(str(tmp_path / "export.csv"), header)
    export.replace(claims_df.select(*S.EXPORT_COLUMNS).coalesce(1))
    assert row_multiset(
        exports.read_export(spark, export.path), S.DIAGNOSIS
    ) == row_multiset(claims_df, S.DIAGNOSIS)


def test_large_export_file_is_read_in_parallel(spark, tmp_path):
    (tmp_path / "export.csv").write_text(f"{LINE}\n" * 1000)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        claims_df = exports.read_export(spark, str(tmp_path / "export.csv"))
    assert claims_df.count() == 1000 and len(claims_df.inputFiles()) > 10


def test_batch_table_caches_directory_listing(spark, tmp_path, monkeypatch):
    find_calls, original_find = [], files.find
    monkeypatch.setattr(
        files, "find", lambda *args: find_calls.append(args) or original_find(*args)
    )
    table = BatchTable(spark, str(tmp_path), fan_in=2)
    for batch_id in range(4):
        table.append(batch_id, spark.range(1))
        assert table.has(batch_id) and table.read().count() == batch_id + 1
    assert len(find_calls) == 1


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            "".join(f"{n}\n" if n % 9 else "\n" for n in range(1, 501))
        )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines_df = exports.read_export_lines(spark, str(tmp_path))
    assert row_multiset(lines_df, "line_no", "line") == {
        (n, str(n) if n % 9 else ""): 2 for n in range(1, 501)
    }


def test_replace_months_overwrites_only_affected_partitions(spark, tmp_path):
    table = MonthlyClaims(spark, str(tmp_path / "claims"))
    table.publish(
        make_typed_claims(
            spark, clm_from_dt=[day(0), day(40), day(41), None], clm_pmt_amt=1
        )
    )
    january_files = set(tmp_path.glob("claims/claim_month=2009-01/*"))
    assert table.latest_month() == "2009-02"
    table.replace_months(make_typed_claims(spark, clm_from_dt=[day(45)], clm_pmt_amt=7))
    totals = dict(
        table.control_totals().select("claim_month", "total_payment").collect()
    )
    assert totals == {"2009-01": 1, "2009-02": 7, "undated": 1}
    assert january_files and january_files == set(
        tmp_path.glob("claims/claim_month=2009-01/*")
    )


@pytest.mark.parametrize(
    ("merge", "expected"),
    [(keep_latest, [0, 1, 2, 3, 3]), (sum_by_key, [0, 1, 3, 5, 3])],
)
def test_batch_table_merges_across_levels_and_ignores_replays(
    spark, tmp_path, merge, expected
):
    table = BatchTable(spark, str(tmp_path), merge(["id"]), fan_in=3)
    for batch_id in (0, 1, 2, 2, 3, 0):
        table.append(
            batch_id,
            spark.range(batch_id, batch_id + 2).selectExpr("id", f"{batch_id}L AS n"),
        )
    assert len(list(tmp_path.glob("*-level1"))) == 1
    assert (
        values(BatchTable(spark, str(tmp_path), merge(["id"])).read(), "n", "id")
        == expected
    )


def test_compaction_preserves_rows_without_rewriting_older_levels(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), fan_in=2)
    table.append(0, spark.range(-9, 0))
    table.replace(1, spark.range(2))
    for i in range(2, 9):
        table.append(10 * i, spark.range(i, i + 1))
        assert values(table.read(), "id", "id") == list(range(i + 1))
    active_dir_names = {
        Path(file).parent.name.lstrip("0") for file in table.read().inputFiles()
    }
    assert active_dir_names == {"1-level99", "50-level2", "70-level1", "80-level0"}
    retained_dirs = set(tmp_path.iterdir()) - set(map(Path, table.superseded()))
    assert {
        directory.name.lstrip("0") for directory in retained_dirs
    } == active_dir_names


def test_uncommitted_compaction_leaves_source_batches_readable(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), fan_in=2)
    for batch_id in range(2):
        table.append(batch_id, spark.range(batch_id, batch_id + 1))
    (tmp_path / "000000000001-level1" / "_SUCCESS").unlink()
    assert values(table.read(), "id", "id") == [0, 1]
    table.append(2, spark.range(2, 3))
    assert values(table.read(), "id", "id") == [0, 1, 2]


def test_uncommitted_batch_is_ignored_and_rewritten_on_retry(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    table.append(0, spark.range(1))
    table.append(5, spark.range(100, 200))
    (tmp_path / "000000000005-level0" / "_SUCCESS").unlink()
    assert values(table.read(), "id", "id") == [0]
    table.append(5, spark.range(1, 2))
    assert values(table.read(), "id", "id") == [0, 1]
    with pytest.raises(ValueError, match="out of order"):
        table.append(3, spark.range(1))


def test_reversal_excludes_claim_from_earlier_and_later_batches(spark, tmp_path):
    def make_ids_df(*claim_ids):
        return create_local_df(
            spark, [(claim_id,) for claim_id in claim_ids], "clm_id string"
        )

    table = ReversibleClaims(spark, str(tmp_path))
    table.apply(0, make_ids_df("A", "B", None), make_ids_df())
    assert row_multiset(table.read()) == row_multiset(make_ids_df("A", "B", None))
    table.apply(1, make_ids_df("B"), make_ids_df("A"))
    table.apply(2, make_ids_df("A"), make_ids_df())
    assert row_multiset(table.read()) == row_multiset(make_ids_df("B", "B", None))


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_path(spark, "table").startswith(checkpoint_dir)
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        scoped_file = Path(scoped_df.inputFiles()[0].removeprefix("file://"))
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert materialize(outer_df) is outer_df and outer_df.count() == 3
