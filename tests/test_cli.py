import pytest

from folioscope import cli
from folioscope.jobs import sql
from folioscope.session import configure_shuffle_partitions
from folioscope.sources.inputs import FileInputs
from folioscope.sources.warehouse import Warehouse
from tests.support import AS_OF, days_ago, assert_same_rows, run_sql


def test_job_writes_snapshot_for_as_of_date(spark, tables, tmp_path):
    args = [
        "stock_activity",
        "--input",
        tables,
        "--as-of",
        str(days_ago(14)),
        "--warehouse",
        str(tmp_path),
    ]
    assert cli.main(args) == 0
    snapshot_df = (
        Warehouse(spark, tmp_path).table("stock_activity").read_snapshot(days_ago(14))
    )
    assert_same_rows(
        snapshot_df.toArrow(),
        run_sql(tables, sql.build_statement("stock_activity", days_ago(14))),
    )


def test_passes_parameters_and_settings_to_job(spark, tables, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "fund_affinity",
            "--input",
            tables,
            "--as-of",
            str(AS_OF),
            "--save",
            output_path,
            "--excluded-funds",
        ]
    )
    assert not spark.read.parquet(output_path).filter("fund_code = '863001'").isEmpty()


def test_loads_campaign_algorithms_from_python_files(tmp_path):
    path = tmp_path / "own.py"
    path.write_text(
        "NAME, VERSION, OUTPUT_SCHEMA, score = 'own', '1', 'score double', len"
    )
    args = [
        "campaign_execution",
        "--input",
        "x",
        "--as-of",
        str(AS_OF),
        "--algorithms",
        str(path),
    ]
    assert [
        algorithm.name for algorithm in cli.build_parser().parse_args(args).algorithms
    ] == ["own"]


def test_shuffle_partitions_scale_with_input_unless_already_configured(spark, tables):
    session = spark.newSession()
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    configure_shuffle_partitions(
        session, FileInputs(session, tables).largest_table_bytes()
    )
    assert session.conf.get(conf_key, None) is None
    for table_bytes in (2**40, 2**41):
        configure_shuffle_partitions(session, table_bytes)
        assert session.conf.get(conf_key) == "32768"


def test_as_of_argument_is_required(capsys):
    with pytest.raises(SystemExit):
        cli.main(["customer_profile", "--input", "x"])
    assert "--as-of" in capsys.readouterr().err
