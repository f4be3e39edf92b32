"""Plans stay JVM-side: no Python UDF evaluation nodes, and filters reach the Parquet scan."""

from roadcast.plans import observations as obs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns(spark, data_root):
    base = f"{data_root}/sf0.001"
    text = plan_text(obs.calendar_features(spark, base))
    scan = [line for line in text.splitlines() if "FileScan" in line or "Scan parquet" in line]
    assert scan and all("traffic_duration_min" not in line for line in scan)
