import csv
import gzip
import io
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from shelfcast.sources.csv_files import read_csv_table, read_fields, write_csv
from shelfcast.sources.result_files import read_forecasts, read_recommendations
from shelfcast.sources.schemas import DAILY_SALES, STORES
from shelfcast.sources.tables import RetailTables
from tests.comparison import assert_same_rows
from tests.made_up import column, day, create_table_df, store
from tests.settings import LARGE_TABLE_CONFIGS, spark_settings
from tests.shuffles import count_spark_jobs, count_shuffled_rows

SALES_HEADER = ",".join(DAILY_SALES.columns)
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def as_csv(rows) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("id", "text"), *rows])
    return buffer.getvalue().encode()


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    cities = [None, "", " ", " padded ", "a,b", '"', '""', 'say "hi"']
    cities += ["a\nb", "a\r\nb", "a\rb", "\\", '\\"', "#x", "限定"]
    stores_df = create_table_df(
        spark,
        STORES,
        [store(f"{city or ''}{n}", city=city) for n, city in enumerate(cities)],
    ).coalesce(1)
    write_csv(stores_df, str(tmp_path / "stores.csv"))
    assert_same_rows(
        read_csv_table(spark, str(tmp_path / "stores.csv"), STORES), stores_df
    )


def test_reads_alternate_filename_with_bom_and_crlf(spark, tmp_path):
    (tmp_path / "sales.csv").write_bytes(
        f"\ufeff{SALES_HEADER}\r\n2025-01-01,S1,P1,3,2.5000,,0.0\r\n".encode()
    )
    (row,) = RetailTables(spark, str(tmp_path)).daily_sales.collect()
    assert tuple(row) == (day(0), "S1", "P1", 3, Decimal("2.50"), None, Decimal(0))


# These inputs are intentionally malformed.
@pytest.mark.parametrize(
    "text",
    [
        f"{SALES_HEADER}\n2025-02-30,S1,P1,3,2.5,,0",
        f"{SALES_HEADER}\n2025,S1,P1,3,2.5,,0",
        f"{SALES_HEADER}\n2025-01-01,S1,P1,3.5,2.5,,0",
        f'{SALES_HEADER}\n2025-01-01,S1,P1,3,"2,5",,0',
        f"{SALES_HEADER}\n2025-01-01,S1,P1,3,2.555,,0",
        f"{SALES_HEADER}\n2025-01-01,S1,P1,3,-0.004,,0",
        f"{SALES_HEADER}\n2025-01-01,S1,P1,3,2.5,,1004e-3",
        f'{SALES_HEADER}\n2025-01-01,S1,P"1",3,2.5,,0',
        f"{SALES_HEADER}\n{SALES_HEADER}",
        "",
        f"{SALES_HEADER}\n2025-01-01,S1,P1,3",
        f"{SALES_HEADER}\n2025-01-01,S1,P1,3,2.5,,0,extra",
        "date,product_id,store_id,units_sold,selling_price,promotion_id,discount_pct\n2025-01-01,P1,S1,3,2.5,,0",
    ],
)
def test_malformed_csv_raises(spark, tmp_path, text):
    (tmp_path / "sales.csv").write_text(text)
    with pytest.raises(Exception, match="unreadable"):
        read_csv_table(spark, str(tmp_path / "sales.csv"), DAILY_SALES).collect()


@pytest.mark.parametrize("value", ["a,b", 'a\r\n\nid,text\n"b"'])
def test_file_is_split_across_partitions_even_with_multiline_values(
    spark, tmp_path, value
):
    escaped = value.replace('"', '""')
    (tmp_path / "big.csv").write_bytes(
        ("id,text\n" + "".join(f'{n},"{escaped}"\n' for n in range(2000))).encode()
    )
    with spark_settings(
        spark, LARGE_TABLE_CONFIGS | {"spark.sql.files.maxPartitionBytes": "4k"}
    ):
        records_df = read_fields(spark, [str(tmp_path / "big.csv")], ["id", "text"])
        assert records_df.select(F.spark_partition_id()).distinct().count() > 1
        assert sorted(records_df.collect()) == sorted(
            (str(n), value) for n in range(2000)
        )


@pytest.mark.parametrize("split_bytes", ["5", "128m"])
def test_line_ending_and_blank_line_handling_is_independent_of_split_size(
    spark, tmp_path, split_bytes
):
    def write_and_read(filename, content):
        (tmp_path / filename).write_bytes(content)
        return sorted(
            read_fields(spark, [str(tmp_path / filename)], ["id", "text"]).collect()
        )

    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert write_and_read("mixed", b"id,text\n1,a\r\n2,b\n") == [
            ("1", "a"),
            ("2", "b"),
        ]
        assert write_and_read("header", b"id,text\r\n1,a\n\n2,b") == [
            ("1", "a"),
            ("2", "b"),
        ]
        for filename, content in {
            "blank": b"id,text\n1,a\n  \n2,b\n",
            "unclosed": b'id,text\n1,"a\n2,b\n',
        }.items():
            with pytest.raises(Exception, match="unreadable record"):
                write_and_read(filename, content)


def test_unclosed_quote_raises_before_buffering_rest_of_file(spark, tmp_path):
    (tmp_path / "stray.csv").write_text('id,text\n1,"a\n' + "2,b\n" * 100_000)
    with pytest.raises(ValueError, match="a quote stays open"):
        read_fields(spark, [str(tmp_path / "stray.csv")], ["id", "text"])


@pytest.mark.parametrize("split_bytes", ["100k", "128m"])
def test_multiline_values_are_limited_only_by_max_record_bytes(
    spark, tmp_path, split_bytes
):
    rows = [("1", "a"), ("2", "x,y\n" * 150_000), ("3", "b")]
    (tmp_path / "long.csv").write_bytes(as_csv(rows))
    with spark_settings(spark, {MAX_PARTITION_BYTES_KEY: split_bytes}):
        assert (
            sorted(read_fields(spark, [str(tmp_path)], ["id", "text"]).collect())
            == rows
        )
        with pytest.raises(Exception, match="unreadable record"):
            read_fields(
                spark, [str(tmp_path)], ["id", "text"], max_record_bytes=500_000
            ).collect()


@pytest.mark.parametrize("spanning", [{1000}, range(4000)])
def test_shuffles_only_records_crossing_split_boundaries(spark, tmp_path, spanning):
    rows = [
        (str(n), "two\nlines" if n in spanning else "one line") for n in range(4000)
    ]
    num_splits = (tmp_path / "big.csv").write_bytes(as_csv(rows)) // 8192 + 1
    with spark_settings(spark, LARGE_TABLE_CONFIGS | {MAX_PARTITION_BYTES_KEY: "8k"}):
        records_df = read_fields(spark, [str(tmp_path)], ["id", "text"])
        assert count_shuffled_rows(records_df) <= 2 * min(len(spanning), num_splits)
        assert sorted(records_df.collect()) == sorted(rows)


@pytest.mark.parametrize(
    ("split_bytes", "batch_rows"), [("170", "1"), ("900", "3"), ("128m", "7")]
)
def test_random_csv_files_round_trip_across_split_and_batch_sizes(
    spark, tmp_path, split_bytes, batch_rows
):
    rng, expected = random.Random(split_bytes), []
    for filename in ("a.csv", "b [1] 50%.csv", "plain.csv", "packed.csv.gz"):
        tokens = ["x", "é", ",", '"'] + (
            [] if filename == "plain.csv" else ["\n", "\r\n", "\nid,text\n", "y\n" * 70]
        )
        rows = [
            (f"{filename}{n}", "".join(rng.choices(tokens, k=rng.randint(1, 4))))
            for n in range(12)
        ]
        (tmp_path / filename).write_bytes(
            gzip.compress(as_csv(rows)) if filename.endswith(".gz") else as_csv(rows)
        )
        expected += rows
    read_configs = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
        "spark.sql.files.openCostInBytes": "0",
    }
    with spark_settings(spark, read_configs):
        with spark_settings(spark, {MAX_PARTITION_BYTES_KEY: split_bytes}):
            records_df = read_fields(spark, [str(tmp_path)], ["id", "text"])
        # The splits from the initial scan are reused, even though Spark would now plan different ones.
        assert sorted(records_df.collect()) == sorted(expected)


def test_detects_duplicate_header_in_multiline_csv(spark, tmp_path):
    (tmp_path / "twice.csv").write_bytes(as_csv([("1", "a\nb")]) * 2)
    with pytest.raises(ValueError, match="header occurs more than once"):
        read_fields(spark, [str(tmp_path)], ["id", "text"])


def test_spark_job_count_is_independent_of_result_file_count(spark, tmp_path):
    csv_templates = [
        "date,store_id,product_id,actual,forecast\n{},S{},P1,1,2",
        "date,store_id,product_id,y_pred,y_true\n{},S{},P1,2,1",
    ]

    def count_read_jobs(num_files):
        (tmp_path / str(num_files)).mkdir()
        for n in range(num_files):
            (tmp_path / f"{num_files}/{n}.csv").write_text(
                csv_templates[n % 2].format(day(0), n)
            )
        rows = []
        num_jobs = count_spark_jobs(
            spark,
            lambda: rows.extend(
                read_forecasts(spark, str(tmp_path / str(num_files))).collect()
            ),
        )
        assert sorted(row[1:5] for row in rows) == sorted(
            (f"S{n}", "P1", 1, 2) for n in range(num_files)
        )
        return num_jobs

    assert count_read_jobs(150) == count_read_jobs(4) <= 4


def test_read_forecasts_uses_per_file_headers_and_rejects_empty_or_missing_files(
    spark, tmp_path
):
    (tmp_path / "run/late").mkdir(parents=True)
    (tmp_path / "run/_SUCCESS").touch()
    (tmp_path / "run/a.csv").write_text(
        '\ufeff"date",store_id,product_id,actual,forecast\r\n2025-01-01,S1,P1,1,2\r\n'
    )
    (tmp_path / "run/late/b.csv").write_text(
        'a.b,y_pred,y_true,date,store_id,product_id\n"x\ny",4,3,2025-01-02,S1,P1'
    )
    assert [
        row[3:5] for row in sorted(read_forecasts(spark, str(tmp_path)).collect())
    ] == [(1, 2), (3, 4)]
    (tmp_path / "run/cut off.csv").touch()
    with pytest.raises(ValueError, match="cut off.csv"):
        read_forecasts(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        read_forecasts(spark, str(tmp_path / "absent"))


def test_forecast_columns_are_resolved_from_each_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "y_pred,date,store_id,product_id,y_true,note\n1.5,2025-01-01,007, P1,,x\n"
    )
    (tmp_path / "b.csv").write_text(
        "date,store_id,product_id,actual,forecast,prediction\n2025-01-02,S1,P1,4,9,2\n"
    )
    assert [
        tuple(row)
        for row in read_forecasts(spark, str(tmp_path)).orderBy("date").collect()
    ] == [
        (day(0), "007", " P1", None, Decimal("1.50"), "y_true", "y_pred"),
        (day(1), "S1", "P1", 4, Decimal("2.00"), "actual", "prediction"),
    ]


def test_missing_required_column_error_lists_accepted_aliases(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "date,store_id,product_id,actual,guess\n2025-01-01,S1,P1,1,2\n"
    )
    with pytest.raises(
        ValueError, match="'predicted_demand', 'prediction', 'forecast', 'y_pred'"
    ):
        read_forecasts(spark, str(tmp_path))


def test_14_day_forecast_is_not_read_as_daily_demand(spark, tmp_path):
    header = "store_id,product_id,risk,replenishment_units,forecast_next_14_days"
    (tmp_path / "a.csv").write_text(
        f"{header},expected_daily_demand\nS1,P1,LOW,0,140,10\n"
    )
    (tmp_path / "b.csv").write_text(f"{header}\nS2,P1,LOW,0,140\n")
    recommendations_df = read_recommendations(spark, str(tmp_path)).orderBy("store_id")
    assert recommendations_df.select(
        "expected_daily_demand", "forecast_next_14_days"
    ).collect() == [(10, 140), (None, 140)]
