"""Estimated population totals and their standard errors.

* ``tally``               total weight of every observed key combination;
                          a null key is a group of its own.
* ``tally_wide``          the same with one column per level of one key, in a
                          single aggregation (no separate pivot shuffle).
* ``tally_replicate_se``  bootstrap standard error from replicate weights:
                          ``sqrt(sum_r (n_r - n)^2 / (R - 1))``.
* ``tally_linearized_se`` design-based standard error from strata and sampling
                          units: ``sum_h m_h/(m_h-1) * sum_j (z_hj - zbar_h)^2``
                          over all ``m_h`` units of stratum ``h``.
* ``stratum_variance``    the linearised variance per cell from unit totals,
                          shared by the linearised errors of levels and changes.
* ``post_stratification`` and ``tally_post_stratified_se``: base weights
                          calibrated to known post-stratum populations, and
                          the linearised standard error of calibrated totals.

All of them aggregate partially on the executors before any shuffle, so a
state or stratum holding a large share of the rows does not overload one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveytab.operators.design import Design
from surveytab.operators.tables import join_null_safe


def tally(design: Design, by: Sequence[str], name: str = "n") -> DataFrame:
    rows = design.rows([*by, design.weight])
    return rows.groupBy(*by).agg(F.sum(design.weight).alias(name))


def tally_wide(
    design: Design,
    by: Sequence[str],
    column: str,
    levels: Sequence[str],
    total: str | None = None,
) -> DataFrame:
    """One row per ``by`` group, one column per level of ``column`` holding its estimate.

    A level absent from a group is null.  ``total``, when given, names a column
    with the estimate over all rows of the group.
    """
    rows = design.rows([*by, column, design.weight])
    w = F.col(design.weight)
    aggs = [F.sum(F.when(F.col(column) == F.lit(lvl), w)).alias(lvl) for lvl in levels]
    if total:
        aggs.append(F.sum(w).alias(total))
    return rows.groupBy(*by).agg(*aggs)


def replicate_long(
    rows: DataFrame,
    by: Sequence[str],
    weight: Column,
    reps: Column,
    count: int,
    measures: dict[str, Column | None],
) -> DataFrame:
    """Totals per group and replicate in long form: ``(by..., _r, measure...)``.

    ``_r`` is 0 for the full-sample weight and 1..R for the replicates.  Each
    row is exploded into its R + 1 weights and summed per (group, replicate);
    the partial aggregate holds groups x (R + 1) entries per task, so only
    that is shuffled.  A measure is the sum of the weights of rows where its
    condition holds (every row when the condition is None).
    """
    arr = F.concat(
        F.array(weight.cast("double")),
        F.slice(F.coalesce(reps, F.array().cast("array<double>")), 1, count),
    )
    conds = {k: (F.lit(True) if c is None else c) for k, c in measures.items()}
    exploded = rows.select(
        *by, *[c.alias(f"_c_{k}") for k, c in conds.items()], F.posexplode(arr).alias("_r", "_w")
    )
    return exploded.groupBy(*by, "_r").agg(
        *[F.sum(F.when(F.col(f"_c_{k}"), F.col("_w")).otherwise(0.0)).alias(k) for k in conds]
    )


def replicate_estimate(long: DataFrame, by: Sequence[str], value: Column, count: int, name: str) -> DataFrame:
    """Full-sample estimate ``name`` and ``name_se = sqrt(sum_r (x_r - x)^2 / (R - 1))`` per group.

    ``value`` is computed per (group, replicate) row of ``long``.  The error is
    null when the estimate or any replicate value is null.  The window and the
    aggregate share one partitioning by group.
    """
    x = long.select(*by, "_r", value.alias("_x"))
    full = F.max(F.when(F.col("_r") == 0, F.col("_x"))).over(Window.partitionBy(*by))
    dev = F.when(F.col("_r") > 0, (F.col("_x") - F.col("_full")) * (F.col("_x") - F.col("_full")))
    agg = x.withColumn("_full", full).groupBy(*by).agg(
        F.max(F.when(F.col("_r") == 0, F.col("_x"))).alias(name),
        F.sum(dev).alias("_ss"),
        F.count(dev).alias("_k"),
    )
    se = F.when(F.col("_k") == count, F.sqrt(F.col("_ss") / F.lit(float(count - 1))))
    return agg.select(*by, name, se.alias(f"{name}_se"))


def tally_replicate_se(design: Design, by: Sequence[str]) -> DataFrame:
    if not design.replicates:
        raise ValueError("the design has no replicate weights")
    rows = design.rows([*by, design.weight, design.replicates])
    long = replicate_long(
        rows, by, F.col(design.weight), F.col(design.replicates), design.replicate_count, {"_t": None}
    )
    return replicate_estimate(long, by, F.col("_t"), design.replicate_count, "n")


def _lonely_term(s: Column, stratum: Column, lonely: str) -> Column:
    """Contribution of a stratum with one sampling unit whose total is ``s``."""
    if lonely == "adjust":
        return s * s
    if lonely == "remove":
        return F.lit(0.0)
    if lonely == "fail":
        return F.raise_error(F.concat(F.lit("stratum with one sampling unit: "), stratum.cast("string")))
    raise ValueError(f"lonely must be 'adjust', 'remove' or 'fail', not {lonely!r}")


def stratum_variance(cell_units: DataFrame, by: Sequence[str], design: Design, lonely: str) -> DataFrame:
    """Linearised variance from unit totals ``z`` per (cell, stratum, unit).

    Units of the stratum without rows in the cell have ``z = 0``; they enter
    through ``m`` without being materialised.  The sum of squares is merged
    from per-stratum count, sum and variance, which stays accurate when the
    unit totals are large and close together.
    """
    st = design.stratum
    single = _lonely_term(F.col("_s"), F.col(st), lonely)
    per_stratum = cell_units.groupBy(*by, st).agg(
        F.count(F.lit(1)).alias("_k"),
        F.sum("_z").alias("_s"),
        F.var_pop("_z").alias("_v"),
    )
    joined = join_null_safe(per_stratum, design.units(), [st], "inner")
    k, s, v, m = F.col("_k"), F.col("_s"), F.col("_v"), F.col("_m")
    mean_m = s / m
    mean_k = s / k
    ssd = v * k + k * (mean_k - mean_m) * (mean_k - mean_m) + (m - k) * mean_m * mean_m
    contrib = F.when(m > 1, m / (m - 1) * ssd).otherwise(single)
    return joined.groupBy(*by).agg(F.sum(s).alias("_zsum"), F.sum(contrib).alias("_var"))


def tally_linearized_se(design: Design, by: Sequence[str], lonely: str = "adjust") -> DataFrame:
    """Totals and linearised standard errors; a one-unit stratum adds ``z^2`` under ``adjust``."""
    st, psu, w = design.stratum, design.psu, design.weight
    rows = design.rows([*by, st, psu, w])
    cell_units = rows.groupBy(*by, st, psu).agg(F.sum(w).alias("_z"))
    var = stratum_variance(cell_units, by, design, lonely)
    return var.select(*by, F.col("_zsum").alias("n"), F.sqrt(F.greatest(F.col("_var"), F.lit(0.0))).alias("n_se"))


def post_stratification(design: Design) -> DataFrame:
    """Per post-stratum: population, base-weight sum, calibration factor and delivered final-weight sum."""
    p = design.post
    rows = design.rows([p, design.population, design.base_weight, design.weight], in_domain=False)
    return rows.groupBy(p).agg(
        F.max(design.population).alias("population"),
        F.sum(design.base_weight).alias("base_sum"),
        F.sum(design.weight).alias("final_sum"),
    ).select(
        p,
        "population",
        "base_sum",
        F.try_divide(F.col("population").cast("double"), F.col("base_sum")).alias("factor"),
        "final_sum",
    )


def calibrated_rows(design: Design, columns: Sequence[str]) -> DataFrame:
    """Distinct rows with ``_wc``, the base weight times its post-stratum's calibration factor.

    The factors come from all rows of the period, whatever the domain; rows
    without a post-stratum have no known population and get no calibrated
    weight, so they are left out.  The factors are summed from the same
    distinct rows that receive them, so the period is scanned and
    de-duplicated once.
    """
    p, pop, base = design.post, design.population, design.base_weight
    frame = replace(design, frame=design.frame.where(F.col(p).isNotNull()))
    rows = frame.rows(list(dict.fromkeys([*columns, p, pop, base])), in_domain=False)
    factors = rows.groupBy(p).agg(
        F.try_divide(F.max(pop).cast("double"), F.sum(base)).alias("factor")
    )
    out = rows.join(factors, p, "left").withColumn("_wc", F.col(base) * F.col("factor")).drop("factor")
    return out.drop(pop) if pop not in columns else out


def tally_post_stratified_se(design: Design, by: Sequence[str], lonely: str = "adjust") -> DataFrame:
    """Calibrated totals per cell and the linearised standard error of ``sum w'(y - ybar_p)``.

    The residual total of unit ``j`` for cell ``c`` is
    ``z_j = a_j(c) - sum_p ybar_cp W_jp``: its calibrated weight in the cell
    minus the cell means of its post-strata times its weight in each.  A unit
    outside the cell still has a residual, so the per-stratum sums
    ``sum_j z_j`` and ``sum_j z_j^2`` are expanded into parts that never pair
    units with cells:

    * ``sum_j a_j(c)`` and ``sum_j a_j(c)^2``  per cell and stratum;
    * ``W_hp = sum_j W_jp``                     per stratum and post-stratum;
    * ``X_chp = sum_j a_j(c) W_jp``             from each unit's own cells and post-strata;
    * ``G_hpq = sum_j W_jp W_jq``               from each unit's own post-strata.

    The last two join rows of the same unit only, so they grow with the rows
    and not with units times cells; everything combined with the cell means
    ``ybar_cp`` is a table of cells, strata and post-strata.
    """
    if design.domain is not None:
        raise ValueError("post-stratified standard errors of a domain are not supported")
    if not by:
        whole = replace(design, frame=design.frame.withColumn("_all", F.lit(1)))
        return tally_post_stratified_se(whole, ["_all"], lonely).drop("_all")
    by = list(by)
    st, psu, p = design.stratum, design.psu, design.post
    rows = calibrated_rows(design, [*by, st, psu])
    cell_post = rows.groupBy(*by, p).agg(F.sum("_wc").alias("_a"))
    post_tot = rows.groupBy(p).agg(F.sum("_wc").alias("_wp"))
    ybar = cell_post.join(post_tot, p, "inner").select(
        *by, p, F.coalesce(F.try_divide(F.col("_a"), F.col("_wp")), F.lit(0.0)).alias("_ybar")
    )
    unit_post = rows.groupBy(st, psu, p).agg(
        F.coalesce(F.sum("_wc"), F.lit(0.0)).alias("_wjp")
    )
    own = rows.groupBy(*by, st, psu).agg(F.coalesce(F.sum("_wc"), F.lit(0.0)).alias("_aj"))

    own_sums = own.groupBy(*by, st).agg(
        F.sum("_aj").alias("_s1"), F.sum(F.col("_aj") * F.col("_aj")).alias("_s2")
    )
    post_sums = unit_post.groupBy(st, p).agg(F.sum("_wjp").alias("_whp"))
    spread_sums = ybar.join(post_sums, p, "inner").select(
        *by, st, (-F.col("_ybar") * F.col("_whp")).alias("_s1"), F.lit(0.0).alias("_s2")
    )
    cross = (
        join_null_safe(own, unit_post, [st, psu], "inner")
        .groupBy(*by, st, p)
        .agg(F.sum(F.col("_aj") * F.col("_wjp")).alias("_x"))
    )
    cross_sums = join_null_safe(cross, ybar, [*by, p], "inner").select(
        *by, st, F.lit(0.0).alias("_s1"), (-2.0 * F.col("_ybar") * F.col("_x")).alias("_s2")
    )
    other = unit_post.select(st, psu, F.col(p).alias("_q"), F.col("_wjp").alias("_wjq"))
    gram = (
        join_null_safe(unit_post, other, [st, psu], "inner")
        .groupBy(st, p, "_q")
        .agg(F.sum(F.col("_wjp") * F.col("_wjq")).alias("_g"))
    )
    ybar_q = ybar.select(*by, F.col(p).alias("_q"), F.col("_ybar").alias("_ybar_q"))
    gram_sums = join_null_safe(gram.join(ybar, p, "inner"), ybar_q, [*by, "_q"], "inner").select(
        *by, st, F.lit(0.0).alias("_s1"), (F.col("_ybar") * F.col("_ybar_q") * F.col("_g")).alias("_s2")
    )

    per_stratum = (
        own_sums.unionByName(spread_sums).unionByName(cross_sums).unionByName(gram_sums)
        .groupBy(*by, st)
        .agg(F.sum("_s1").alias("_s"), F.sum("_s2").alias("_ss"))
    )
    s, ss, m = F.col("_s"), F.col("_ss"), F.col("_m")
    contrib = F.when(m > 1, m / (m - 1) * (ss - s * s / m)).otherwise(_lonely_term(s, F.col(st), lonely))
    var = join_null_safe(per_stratum, design.units(), [st], "inner").groupBy(*by).agg(F.sum(contrib).alias("_var"))
    n = cell_post.groupBy(*by).agg(F.sum("_a").alias("n"))
    return join_null_safe(n, var, by).select(*by, "n", F.sqrt(F.greatest(F.col("_var"), F.lit(0.0))).alias("n_se"))
