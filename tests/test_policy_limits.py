"""Parameter tables and values of any size."""

import os
import shutil

from comparing import data_dir
from perkline.plans.policy_analysis import policy_sweep


def test_more_policies_than_one_pass_prices(spark, tmp_path):
    source = data_dir("sf0.001")
    for name in ("employees", "activities"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), tmp_path)
    policies = spark.read.parquet(os.path.join(source, "benefit_policies.parquet")).where("policy_id = 1")
    many = policies.drop("policy_id").crossJoin(spark.range(1, 66).withColumnRenamed("id", "policy_id"))
    many.select(*policies.columns).write.parquet(str(tmp_path / "benefit_policies.parquet"))
    rows = policy_sweep(spark, str(tmp_path)).collect()
    assert sorted(r.policy_id for r in rows) == list(range(1, 66))
    assert len({r.cost_total for r in rows}) == 1
