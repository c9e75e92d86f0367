"""Test ingestion and the daily job. All input files, including the corrupt ones, are synthetic."""

from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError

from stallbook.errors import MissingColumnError, RejectedRecordError
from stallbook.jobs.daily import landing_folder, run_daily
from stallbook.jobs.outputs import OutputTables
from stallbook.sources.ingest import LandingZone, ingest_extracts
from stallbook.sources.tables import ORDER_EXTRACT
from stallbook.storage import versioned_folder
from tests.support.compare import to_multiset, collect_tuples
from tests.support.example import (
    CONFIG,
    FILES,
    EXPECTED_REPORT_ROWS,
    write_example_files,
)


def write_extracts(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


def test_ingest_overwrites_tables_unless_extract_is_missing(spark, tmp_path, target):
    names = ["a.csv", "b.txt"]
    zone = LandingZone(spark, target)
    first_files = {
        "a.csv/1": "x,y.z\n1,2\n1,2,3\n",
        "a.csv/2": "X,x\n3,4\n",
        "b.txt": ' a,"b \r\n\nNA\n',
    }
    status_df = ingest_extracts(
        spark, write_extracts(tmp_path / "first", first_files), target, names
    )
    assert collect_tuples(status_df) == [
        ("a.csv", "loaded", 2, 1),
        ("b.txt", "loaded", 2, 0),
    ]
    assert zone.table("a.csv").columns == ["X", "x_", "y.z"]
    assert to_multiset(zone.table("a.csv")) == to_multiset(
        [(None, "1", "2"), ("3", "4", None)]
    )

    second_source = write_extracts(tmp_path / "second", {"a.csv": "x\n5\n"})
    status_df = ingest_extracts(spark, second_source, target, names)
    assert collect_tuples(status_df) == [
        ("a.csv", "loaded", 1, 0),
        ("b.txt", "missing", 0, 0),
    ]
    assert (
        collect_tuples(zone.table("a.csv")) == [("5",)]
        and zone.rejected("a.csv").isEmpty()
    )
    assert to_multiset(zone.table("b.txt")) == to_multiset([(' a,"b ',), ("NA",)])


@pytest.mark.parametrize("name", ["a.csv", "a.txt"])
def test_corrupt_file_fails_ingest_and_preserves_previous_version(
    spark, tmp_path, target, name
):
    ingest_extracts(
        spark, write_extracts(tmp_path / "good", {name: "x\n1\n"}), target, [name]
    )
    previous_rows = to_multiset(LandingZone(spark, target).table(name))
    corrupt_source = write_extracts(
        tmp_path / "damaged", {f"{name}/part.gz": "not compressed at all"}
    )
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        ingest_extracts(spark, corrupt_source, target, [name])
    assert to_multiset(LandingZone(spark, target).table(name)) == previous_rows


@pytest.mark.parametrize(
    "name, nothing", [("a.csv", "x\n"), ("a.csv", "x\n \n"), ("a.txt", "\n")]
)
def test_empty_extract_is_reported_missing_and_preserves_previous_version(
    spark, tmp_path, target, name, nothing
):
    empty_source = write_extracts(tmp_path / "empty", {name: nothing})
    zone = LandingZone(spark, target)
    assert collect_tuples(ingest_extracts(spark, empty_source, target, [name])) == [
        (name, "missing", 0, 0)
    ]
    assert zone.table(name).isEmpty()
    ingest_extracts(
        spark, write_extracts(tmp_path / "good", {name: "x\n1\n"}), target, [name]
    )
    assert collect_tuples(ingest_extracts(spark, empty_source, target, [name])) == [
        (name, "missing", 0, 0)
    ]
    assert ("1",) in to_multiset(zone.table(name))


def test_interrupted_ingest_serves_previous_version_until_rerun(
    spark, tmp_path, target, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    zone = LandingZone(spark, target)
    new_source = write_extracts(tmp_path / "newer", {"a.csv": "x\n2\n"})
    ingest_extracts(
        spark,
        write_extracts(tmp_path / "older", {"a.csv": "x\n1\n"}),
        target,
        ["a.csv"],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(versioned_folder, "touch", interrupt)
        ingest_extracts(spark, new_source, target, ["a.csv"])
    assert (
        collect_tuples(zone.table("a.csv")) == [("1",)]
        and not zone.versions("a.csv").superseded()
    )
    ingest_extracts(spark, new_source, target, ["a.csv"])
    assert collect_tuples(zone.table("a.csv")) == [("2",)]
    assert len(zone.versions("a.csv").superseded()) == 2


@pytest.mark.parametrize("lenient", [True, False])
def test_only_lenient_extract_accepts_file_with_missing_columns(
    spark, tmp_path, target, lenient
):
    full_header = ",".join(reversed(ORDER_EXTRACT.columns))
    files = {
        "1": f"{full_header}\n5,u1,k1,NEW,paid,NA,o1\n",
        "2": "Note,GMV,Order number\nx,7,o2\n",
    }
    zone = LandingZone(spark, target)
    extract = replace(ORDER_EXTRACT, lenient=lenient)
    df = zone.read_extract(extract, write_extracts(tmp_path / "source", files))
    assert df.columns == list(ORDER_EXTRACT.columns.values())
    padded_rows = [("o2", None, None, None, None, None, "7")] if lenient else []
    assert to_multiset(df) == to_multiset(
        [("o1", None, "paid", "NEW", "k1", "u1", "5"), *padded_rows]
    )
    reasons = collect_tuples(zone.rejected("order.csv").select("reason"))
    assert reasons == ([] if lenient else [("missing_columns",)])


@pytest.mark.parametrize("name", ["", "..", "../elsewhere.csv"])
def test_rejects_empty_or_path_traversal_extract_names(spark, tmp_path, target, name):
    with pytest.raises(ValueError):
        ingest_extracts(spark, str(tmp_path), target, [name])


def test_daily_job_from_raw_files(spark, tmp_path, target):
    lines_sold = {"Ada": 2, "Zoé": 5, "Ben": 0}
    expected = to_multiset(
        ("2018-01", *row, lines_sold[row[9]], 4) for row in EXPECTED_REPORT_ROWS
    )
    with_extra_field = {
        "order.csv": FILES["order.csv"] + "o9,2018-01-20,paid,NEW,k3,u1,1,50\n"
    }
    source = write_example_files(tmp_path / "monday", with_extra_field)
    assert to_multiset(run_daily(spark, source, target, CONFIG)) == expected
    rejected_df = LandingZone(spark, landing_folder(target)).rejected("order.csv")
    assert collect_tuples(rejected_df.select("line_number", "reason")) == [
        (12, "surplus_fields")
    ]
    assert collect_tuples(
        OutputTables(spark, target).faults.read().select("raw_value")
    ) == [("oops",)]

    source_without_shops = write_example_files(tmp_path / "tuesday", {"shop.csv": None})
    assert (
        to_multiset(run_daily(spark, source_without_shops, target, CONFIG)) == expected
    )

    header_only = {"order.csv": FILES["order.csv"].splitlines(keepends=True)[0]}
    truncated_source = write_example_files(tmp_path / "wednesday", header_only)
    assert (
        to_multiset(
            run_daily(spark, truncated_source, target, replace(CONFIG, strict=True))
        )
        == expected
    )


@pytest.mark.parametrize(
    "changed, error",
    [
        (
            {"product.csv": FILES["product.csv"].replace("createdBy", "author")},
            MissingColumnError,
        ),
        ({"shop.csv": FILES["shop.csv"] + 's8,5" nail\n'}, RejectedRecordError),
        ({"order.csv": None}, FileNotFoundError),
    ],
)
def test_strict_daily_job_does_not_publish_on_invalid_input(
    spark, tmp_path, target, changed, error
):
    source = write_example_files(tmp_path / "source", changed)
    with pytest.raises(error):
        run_daily(spark, source, target, replace(CONFIG, strict=True))
    assert OutputTables(spark, target).state("2018-01") is None
    assert OutputTables(spark, target).reports.read().isEmpty()
