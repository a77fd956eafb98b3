import runpy


def test_cli_runs_corpus_job(spark, small_sample, out, monkeypatch):
    monkeypatch.setattr(
        "sys.argv",
        ["rollbook.llm", "page_texts", "--input", small_sample, "--save", out],
    )
    runpy.run_module("rollbook.llm", run_name="__main__")
    assert (
        spark.read.parquet(out).count()
        == spark.read.parquet(f"{small_sample}/pages.parquet").count()
    )
