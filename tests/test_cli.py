import pytest

from blotter.cli import main
from tests.builders import (
    write_parquet_file,
    write_text_file,
    instrument,
    submission,
    trade_json,
    values,
)


def test_queries_command_lists_descriptions(capsys):
    main(["queries"])
    assert "List the newest ten trades of every instrument." in capsys.readouterr().out


def test_query_command_prints_or_saves_results(spark, small_data, target, capsys):
    main(["query", "profile_trades", "--data", small_data])
    assert "correlation_id" in capsys.readouterr().out
    main(["query", "profile_trades", "--data", small_data, "--output", target])
    assert spark.read.parquet(target).count() == 9


def test_daily_batch_command_writes_trade_aggregations(
    spark, tmp_path, target, database
):
    source = write_text_file(tmp_path / "raw", "a.json", trade_json())
    main(
        [
            "run-daily-batch",
            "--source",
            source,
            "--target",
            target,
            "--database",
            database,
        ]
    )
    assert values(spark.table(f"{database}.trade_aggregations"), "total_volume") == [40]


def test_chained_jobs_consume_upstream_output(spark, tmp_path, target, stored):
    rows = [submission(n, trade_json(quantity=n)) for n in (1, 2)]
    submissions = write_parquet_file(
        tmp_path / "submissions", "trade_submissions", rows
    )
    updates = write_parquet_file(
        tmp_path / "updates", "instrument_updates", [instrument(update_id=1)]
    )
    log = f"{target}/event-log"
    instruments = f"{target}/instruments"
    commands = [
        f"load-instruments --updates {updates} --path {instruments}",
        f"publish-trades --submissions {submissions} --target {target} --on-error raise",
        f"stream-trades --source {log} --instruments {instruments} --target {target} --max-files 1",
        f"replay-archive --archive {log} --target {target}/audit --start 2024-03-12"
        ' --end 2024-03-13 --pattern {"detail":{"quantity":[2]}}',
        f"write-instrument-history --instruments {instruments} --updates {updates}"
        f" --target {target}",
    ]
    for command in commands:
        main(command.split())
    landed = values(
        stored("processed/landed-trades"), "quantity", "instrument_metadata.sector"
    )
    assert landed == [(1, "Timber"), (2, "Timber")]
    assert stored("audit/event-log").count() == 1
    assert values(stored("reference/instrument-history"), "version") == [1]


def test_rejects_malformed_duration(capsys):
    with pytest.raises(SystemExit):
        main(
            "expire-serving-items --target t --as-of 2024-04-01 --time-to-live month".split()
        )
    assert "invalid duration" in capsys.readouterr().err
