from folioscope.llm.__main__ import JOBS, main
from folioscope.llm.jobs import read_table


def test_save_option_writes_job_output(spark, tables, tmp_path):
    main(["page_texts", "--input", tables, "--save", str(tmp_path / "texts")])
    assert (
        spark.read.parquet(str(tmp_path / "texts")).count()
        == read_table(spark, tables, "pages").count()
    )
    assert len(JOBS) == 10
