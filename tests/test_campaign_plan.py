"""The planning job's optional analyses agree with its contact list."""

import pytest

from churnlab.plans import reports
from churnlab.session import input_name, output_dir


def test_plan_writes_the_analyses_that_were_asked_for(spark, data_dir):
    root, budget = f"{data_dir}/sf0.001", reports.SWEEP_BUDGETS[1]
    chosen = reports.plan_campaign(spark, root, budget=budget, sweep=True, scenarios=True,
                                   comparison=True).collect()
    folder = output_dir(spark, "plan_campaign", f"run={reports.UPLIFT_RUN}",
                        f"model={reports.UPLIFT_MODEL}", f"budget={budget!r}",
                        f"minimum={reports.DEFAULT_MINIMUM}", f"input={input_name(root)}")
    net = sum(r.incremental_value - r.treatment_cost for r in chosen)
    sweep = {(r.budget, r.method): r for r in spark.read.json(f"{folder}/sweep").collect()}
    assert len(sweep) == 2 * len(reports.SWEEP_BUDGETS)
    assert sweep[budget, "optimal"].net_value == pytest.approx(net)
    compared = {r.method: r for r in spark.read.json(f"{folder}/comparison").collect()}
    assert compared["optimal"].customers == len(chosen)
    assert compared["optimal"].net_value == pytest.approx(net)
    assert spark.read.json(f"{folder}/scenarios").count() > 1
