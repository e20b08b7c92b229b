from datetime import date

from shelfcast.catalog import all_queries
from shelfcast.cli import build_parser, main
from shelfcast.sources.outputs import OutputFolder


def test_every_query_has_a_command():
    parser = build_parser()
    for name, query in all_queries().items():
        assert parser.parse_args(["run", name, "--source", "tables"]).query is query


def test_publishes_shows_and_exports_query_result(
    spark, tidy, output, tmp_path, capsys
):
    args = [
        "run",
        "daily_actual_vs_forecast",
        "--source",
        tidy,
        "--output",
        output,
        "--test-start",
        "2025-12-31",
    ]
    assert main(args) == 0
    assert OutputFolder(spark, output).read("daily_actual_vs_forecast").count() == 2

    capsys.readouterr()
    assert main(["show", output, "daily_actual_vs_forecast"]) == 0
    assert "Forecast" in capsys.readouterr().out

    assert (
        main(["export", output, "daily_actual_vs_forecast", str(tmp_path / "csv")]) == 0
    )
    (part_file,) = (tmp_path / "csv").glob("*.csv")
    assert part_file.read_text().startswith("date,series,units\n2025-12-31,Actual,")


def test_reports_missing_table_without_traceback(spark, tmp_path, capsys):
    assert main(["run", "monthly_trend", "--source", str(tmp_path)]) == 1
    assert "inventory.parquet" in capsys.readouterr().err


def test_published_tables_are_queryable_with_sql(spark, tidy, output, capsys):
    args = [
        "run",
        "monthly_trend",
        "--source",
        tidy,
        "--database",
        "trends",
        "--rows",
        "0",
    ]
    assert (main(args), main([*args, "--output", output])) == (1, 0)
    assert spark.sql("SELECT count(*) FROM trends.monthly_trend").first()[0] == 12
    assert (
        main(["sql", output, "SELECT count(*) * 1000 AS months FROM monthly_trend"])
        == 0
    )
    assert "12000" in capsys.readouterr().out
