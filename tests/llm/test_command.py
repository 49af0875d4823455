from innflow.llm import __main__ as command
from tests.support import get_data_set_path


def test_cli_writes_query_result_to_parquet(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda master: spark)
    output_path = str(tmp_path / "result")
    command.main(
        [
            "page_texts",
            "--inputs",
            get_data_set_path("sf0.001"),
            "--output",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).filter("n_chars > 0").count() > 0
