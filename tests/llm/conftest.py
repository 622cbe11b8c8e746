import pytest
from pyspark.sql import DataFrame


@pytest.fixture
def plans_of(spark, monkeypatch, capsys):
    """Return a function that captures the physical plans of a result and of all DataFrames checkpointed so far."""
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint

    def explain_and_checkpoint(df: DataFrame) -> DataFrame:
        df.explain()
        return checkpoint(df)

    def get_plans(result_df: DataFrame) -> str:
        result_df.explain()
        return capsys.readouterr().out

    monkeypatch.setattr(df_class, "checkpoint", explain_and_checkpoint)
    return get_plans
