import pytest

from scenelake import cli
from scenelake.jobs.reset import CONFIRMATION_PHRASE
from scenelake.sources.lake import INGESTION_LOG, SCENE_CATALOG, SCENE_QA
from scenelake.sources.pages import land_pages
from tests.compare import assert_rows
from tests.rows import (
    SyntheticImagery,
    aoi,
    box_geometry,
    window_bbox,
    item,
    make_page,
    make_product_record,
    table,
)


def test_cli_runs_end_to_end_from_empty_lake_to_trained_model(
    spark, lake, tmp_path, capsys
):
    name = "S2A_T32TPT"
    data_path = str(tmp_path / "data")
    pages_path = str(tmp_path / "pages")
    synthetic = SyntheticImagery().add(name, 48, 48)
    bbox = window_bbox(synthetic.arrays()[name], 5, 5, 20, 20)
    input_tables = {
        "aois": [aoi("field", bbox)],
        "odata_products": [make_product_record(name, b"zip")],
        "scene_archives": [{"product_id": f"id-{name}", "content": b"zip"}],
        "provider_faults": [],
        "scene_headers": synthetic.headers,
        "band_blocks": synthetic.blocks,
    }
    for table_name, rows in input_tables.items():
        table(spark, table_name, rows).write.parquet(
            f"{data_path}/{table_name}.parquet"
        )
    land_pages(
        table(spark, "stac_pages", [make_page(1, item(name, box_geometry(*bbox)))]),
        pages_path,
    )

    def run_command(command, *options):
        cli.main([command, "--root", lake.root, "--schema", lake.schema, *options])
        return capsys.readouterr().out.strip()

    assert "n_added=1" in run_command(
        "discover", "--data", data_path, "--pages", pages_path, "--catalog-url", "x"
    )
    assert "success" in run_command("ingest", "--provider", data_path)
    assert "success" in run_command("prepare", "--data", data_path, "--mask")
    assert (
        run_command(
            "export-windows", "--data", data_path, "--output", str(tmp_path / "windows")
        )
        == "2 files written"
    )
    assert "bad_archive" in run_command(
        "prepare-archives", "--archives", lake.archives.root, "--bands", "B02"
    )
    assert "Version 1" in run_command("grow", "--data", data_path, "--patch-size", "16")
    date_args = "--start", "2022-01-01", "--end", "2022-12-31"
    run_id = run_command(
        "dataset", "--data", data_path, *date_args, "--patch-size", "16"
    )
    assert "train" in run_command("train", "--dataset-run", run_id, "--epochs", "1")
    assert_rows(lake.read("models").select("dataset_run_id"), [(run_id,)])
    run_command("reset", "--confirm", CONFIRMATION_PHRASE)
    assert [lake.read(t).count() for t in (SCENE_CATALOG, INGESTION_LOG, SCENE_QA)] == [
        0,
        0,
        2,
    ]

    cli.main(
        [
            "query",
            "validate_aois",
            "--data",
            data_path,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_rows(spark.read.parquet(str(tmp_path / "out")), [("field", True, None, 365)])


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        cli.main(["query", "nonsense", "--data", "anywhere"])
