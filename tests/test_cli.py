from pathlib import Path

import pyarrow.parquet as pq

from tests.comparison import assert_matches_sql, fetch_rows
from wardlens import catalog
from wardlens.cli import main
from wardlens.streaming.feeds import FEED_QUALITY
from wardlens.streaming.queries import stream_feed_quality


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(catalog.queries())
    assert all(line.endswith(".") for line in lines)


def test_readme_lists_every_query():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in catalog.queries() if f"| `{name}` |" not in readme] == []


def test_query_writes_full_result(spark, tiny_export, tmp_path):
    output_dir = str(tmp_path / "result")
    main(["query", "link_patient", tiny_export, "--output", output_dir])
    assert_matches_sql(
        spark.read.parquet(output_dir),
        tiny_export,
        catalog.statement(catalog.queries()["link_patient"]),
    )


def test_stream_ingests_each_file_exactly_once(spark, tiny_export, tmp_path, warehouse):
    messages = pq.read_table(f"{tiny_export}/incident_feed.parquet")
    (tmp_path / "inbox/incident_feed").mkdir(parents=True)
    for i, batch in enumerate((messages[:60], messages[60:], messages[:0])):
        pq.write_table(batch, tmp_path / f"inbox/incident_feed/{i}.parquet")
        main(
            [
                "stream",
                "feed-quality",
                str(tmp_path / "inbox"),
                tiny_export,
                warehouse.root,
            ]
        )
    assert_matches_sql(
        warehouse.read(FEED_QUALITY),
        tiny_export,
        catalog.statement(stream_feed_quality),
    )


def test_warehouse_commands_end_to_end(spark, tiny_export, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "result")
    main(
        [
            "refresh",
            tiny_export,
            warehouse_dir,
            "--as-of",
            "2026-01-01",
            "--stop-after",
            "patients",
        ]
    )
    main(["resume", tiny_export, warehouse_dir])
    main(["apply-feeds", tiny_export, warehouse_dir, "--as-of", "2026-04-01"])
    main(["compact", warehouse_dir])
    count_sql = (
        "SELECT count(*) AS n FROM v2_incident JOIN f_incident USING (incident_id)"
    )
    main(["sql", warehouse_dir, count_sql, "--output", output_dir])
    assert spark.read.parquet(output_dir).collect() == fetch_rows(
        tiny_export, "SELECT count(*) FROM merged_incidents"
    )
