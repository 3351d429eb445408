"""Rule-based customer context: usage, price sensitivity, baseline churn, value.

These are fixed business rules, not fitted models.  Coefficients are keyword
arguments with the rules' defaults so a team can recalibrate them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _null_if_any(expr: Column, *inputs: Column) -> Column:
    cond = None
    for c in inputs:
        cond = c.isNull() if cond is None else (cond | c.isNull())
    return F.when(cond, F.lit(None)).otherwise(expr) if cond is not None else expr


def context_features(customers: DataFrame) -> DataFrame:
    """Add is_monthly_contract, usage_intensity and price_elasticity.

    is_monthly_contract is 1 only for the exact level 'Month-to-month'.
    usage_intensity = 0.3*tenure/60 + 0.4*[OnlineSecurity = 'No'] + 0.3*(1 - monthly);
    price_elasticity is 1.5 below 50 of monthly charges, 0.3 above 80, else 1.0.
    """
    monthly = F.when(F.col("Contract") == "Month-to-month", 1).otherwise(0)
    security_no = F.when(F.col("OnlineSecurity") == "No", 1).otherwise(0)
    tenure = F.col("tenure").cast("double")
    usage = (F.lit(0.3) * tenure / 60.0 + F.lit(0.4) * security_no
             + F.lit(0.3) * (F.lit(1) - monthly))
    charges = F.col("MonthlyCharges")
    elasticity = (F.when(charges.isNull(), F.lit(None).cast("double"))
                  .when(charges < 50, 1.5).when(charges > 80, 0.3).otherwise(1.0))
    return customers.withColumns({
        "is_monthly_contract": monthly.cast("int"),
        "usage_intensity": F.when(tenure.isNull(), F.lit(None).cast("double")).otherwise(usage),
        "price_elasticity": elasticity,
    })


def baseline_churn(customers: DataFrame, lower: float = 0.01, upper: float = 0.30) -> DataFrame:
    """Churn probability without an offer, used to cap uplift.

    0.05 + 0.02*[tenure < 12] + 0.03*monthly + 0.01*(1 - usage) + 0.02*elasticity,
    clipped to [lower, upper]; any null input gives null.
    """
    ctx = context_features(customers)
    tenure = F.col("tenure")
    raw = (F.lit(0.05) + F.lit(0.02) * F.when(tenure < 12, 1).otherwise(0)
           + F.lit(0.03) * F.col("is_monthly_contract")
           + F.lit(0.01) * (F.lit(1.0) - F.col("usage_intensity"))
           + F.lit(0.02) * F.col("price_elasticity"))
    clipped = F.least(F.greatest(raw, F.lit(lower)), F.lit(upper))
    return ctx.withColumn(
        "base_churn_probability",
        _null_if_any(clipped, tenure, F.col("usage_intensity"), F.col("price_elasticity"),
                     F.col("is_monthly_contract")).cast("double"))


def rule_value_score(customers: DataFrame) -> DataFrame:
    """Model-free value: max(100 + 3*tenure + 2*MonthlyCharges, 50); nulls give null."""
    v = F.lit(100.0) + F.lit(3.0) * F.col("tenure") + F.lit(2.0) * F.col("MonthlyCharges")
    return customers.withColumn(
        "value", _null_if_any(F.greatest(v, F.lit(50.0)), F.col("tenure"),
                              F.col("MonthlyCharges")).cast("double"))


def _log1p_tenure(t: Column) -> Column:
    """ln(tenure + 1), -inf at tenure -1 (as the natural log's limit), null below."""
    x = t.cast("double") + 1.0
    return (F.when(x > 0, F.log(x)).when(x == 0, F.lit(float("-inf")))
            .otherwise(F.lit(None).cast("double")))


def targeting_logit(df: DataFrame) -> Column:
    """Scorecard logit for campaign targeting.

    -2.5 + 0.4*u*(2 - m) + 0.3*[tenure < 12] - 0.5*c - 0.3*e*(1 + c) + 0.2*ln(tenure + 1)
    with u usage, m monthly contract, e elasticity and c market competition.
    """
    u, m = F.col("usage_intensity"), F.col("is_monthly_contract")
    e, c, t = F.col("price_elasticity"), F.col("market_competition"), F.col("tenure")
    expr = (F.lit(-2.5) + F.lit(0.4) * u * (F.lit(2) - m)
            + F.lit(0.3) * F.when(t < 12, 1).otherwise(0)
            - F.lit(0.5) * c - F.lit(0.3) * e * (F.lit(1) + c)
            + F.lit(0.2) * _log1p_tenure(t))
    return _null_if_any(expr, u, m, e, c, t)
