"""Tests for file sources and warehouse tables. All edge-case and malformed text is synthetic."""

import csv
import io
from itertools import product

import pytest
from pyspark.sql.functions import assert_true, col, spark_partition_id
from pyspark.sql.types import StructType

from tallyforge.errors import SchemaError
from tallyforge.runtime import create_local_df
from tallyforge.sources import keyed_table
from tallyforge.sources.csv_files import read_delivery, read_export, write_csv
from tallyforge.sources.landing import Feed, parse_feed_records, read_landing_folder
from tallyforge.sources.schemas import require_types
from tests.support import get_physical_plan, rows_of, write_files

ID_TEXT_SCHEMA = "id int, text string"


def test_csv_export_round_trips_edge_case_strings(spark, tmp_path):
    fragments = ["", " ", '"', ",", "\n", "\r\n", "\\", "#", "ñ😀", "NULL"]
    texts = [None, "x" * 2_000_000, *map("".join, product(fragments, repeat=3))]
    df = create_local_df(spark, enumerate(texts), ID_TEXT_SCHEMA).select(
        "text", "id", col("text").alias("last")
    )
    write_csv(df, str(tmp_path / "export"))
    assert rows_of(read_export(spark, str(tmp_path / "export"), df.schema)) == rows_of(
        df
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_feed_parser_reads_csv_writer_output(spark, tmp_path, quoting):
    texts = [
        "".join(fragments) for fragments in product(["", " ", '"', ",", "é"], repeat=2)
    ]
    records = list(product(texts, texts))
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows([("b", "a"), *records])
    landing_dir = write_files(tmp_path / "site", {"list.csv": buffer.getvalue()})
    (tmp_path / "site" / "list scan.csv").write_bytes(b"\xff\xfe")
    files_df = read_landing_folder(spark, landing_dir)
    parsed_df = parse_feed_records(files_df, Feed("list", "list.*", ("a", "b"))).where(
        "well_formed"
    )
    expected = [
        (line, *(text.strip() or None for text in record))
        for line, record in enumerate(records, 2)
    ]
    assert rows_of(parsed_df, "line", "b", "a") == expected
    assert files_df.where("content IS NULL").count() == 1


def test_large_file_is_parsed_across_partitions(scattered, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyforge.sources.landing.LINES_PER_BLOCK", 10)
    files_df = read_landing_folder(
        scattered, write_files(tmp_path / "site", {"list.csv": "a\n" + "x\n" * 1000})
    )
    partition_sizes = dict(
        parse_feed_records(files_df, Feed("list", "list", ("a",)))
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert sum(partition_sizes.values()) == 1000 and max(partition_sizes.values()) < 300


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    failing_df = spark.range(0, 40, 1, 4).where(
        assert_true(col("id") < 39, "bad row").isNull()
    )
    warehouse.replace("numbers", spark.range(2))
    for write in (warehouse.append, warehouse.replace):
        with pytest.raises(Exception, match="bad row"):
            write("numbers", failing_df)
    warehouse.append("numbers", spark.range(5, 6))
    assert rows_of(warehouse.read("numbers")) == [(0,), (1,), (5,)]


def test_replace_can_overwrite_its_source_table(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.read("numbers")
    warehouse.append("numbers", spark.range(3))
    warehouse.replace("numbers", warehouse.read("numbers").where("id > 1"))
    assert rows_of(warehouse.read("numbers")) == [(2,)]


def test_keyed_table_applies_upserts_and_deletes_across_compactions(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MERGES_BETWEEN_REWRITES", 2)
    table, expected = (
        keyed_table.KeyedTable(
            warehouse, "texts", "id", StructType.fromDDL(ID_TEXT_SCHEMA)
        ),
        {},
    )
    for upserts, deletes in [
        ({1: "a", 2: "b"}, [9]),
        ({1: None}, [2]),
        ({3: "c"}, []),
        ({2: "back"}, [1]),
    ]:
        table.merge(
            create_local_df(spark, upserts.items(), ID_TEXT_SCHEMA),
            create_local_df(spark, zip(deletes), "id int"),
        )
        expected = {
            key: text
            for key, text in (expected | upserts).items()
            if key not in deletes
        }
        assert rows_of(table.read()) == sorted(expected.items())
    assert len(warehouse.current_folders("texts")) == 2


def test_column_type_mismatch_raises_schema_error(spark):
    with pytest.raises(SchemaError, match="id is bigint, not date"):
        require_types(spark.range(1), {"id": "date"}, "the delivery")


def test_read_delivery_parses_mixed_schemas_in_one_scan(spark, tmp_path):
    files = {
        f"feed {number}%é.csv": f"{'x,' * number}text,extra{number},id\n{',' * number}t{number},,{number}\n"
        for number in range(100)
    }
    files |= {
        "feed empty.csv": "",
        "feed marked.csv": "\N{BYTE ORDER MARK}id,text\r\n100,t100\r\n",
    }
    for multi_line in (True, False):
        delivery_dir = write_files(tmp_path / str(multi_line), files)
        df = read_delivery(
            spark,
            delivery_dir,
            "feed",
            {"id": "int", "text": "string"},
            multi_line=multi_line,
        )
        assert get_physical_plan(df).count(") Scan csv") == 1
        assert rows_of(df, "id", "text") == [
            (number, f"t{number}") for number in range(101)
        ]


def test_key_range_filter_avoids_full_scan_for_outlier_key(spark, warehouse):
    existing_df = keyed_table.insert_if_absent(
        warehouse, "keys", spark.range(100_000), "id"
    )
    batch_df = spark.range(99_990, 100_500).union(spark.range(7, 8))
    filtered_df = existing_df.where(keyed_table.build_key_range_filter(batch_df, "id"))
    assert (
        "PushedFilters: [Or(" in get_physical_plan(filtered_df)
        and filtered_df.count() == 11
    )
    assert (
        keyed_table.insert_if_absent(warehouse, "keys", batch_df, "id").count() == 500
    )


def test_insert_only_table_is_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr(keyed_table, "MERGES_BETWEEN_REWRITES", 2)
    for end in range(1, 5):
        assert rows_of(
            keyed_table.insert_if_absent(warehouse, "keys", spark.range(end), "id")
        ) == [(end - 1,)]
    assert (
        len(warehouse.current_folders("keys")) == 2
        and warehouse.read("keys").count() == 4
    )
