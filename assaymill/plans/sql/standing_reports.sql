-- The standing reports. They read the table `compounds` through its views `finite_compounds` and
-- `potency_standings`, in which an infinite measure is unknown.
--
-- A "report:" comment names the folder that a statement's result is saved in.
-- Figures are rounded to 10 places first, so that the order of summation cannot tip a half.
-- Row-level reports sort by record_id last, which lets a large tie spread over many tasks.
-- A sort reads its input twice, first for a sample. The short lists REBALANCE the rows that they
-- select, so that it reads those twice and not the whole table.

-- report: target_statistics
-- How potent, lipophilic and heavy are the validated compounds of each target?
SELECT
    target,
    count(*) AS n_compounds,
    round(round(avg(pic50), 10), 3) AS avg_potency,
    round(round(stddev_samp(pic50), 10), 3) AS std_potency,
    round(round(min(pic50), 10), 3) AS min_potency,
    round(round(max(pic50), 10), 3) AS max_potency,
    round(round(avg(logp), 10), 3) AS avg_lipophilicity,
    round(round(avg(mw), 10), 1) AS avg_mol_weight
FROM finite_compounds
WHERE data_quality = 'validated'
GROUP BY target
ORDER BY avg_potency DESC NULLS FIRST, target;

-- report: druglike_candidates
-- Which validated compounds are highly potent and break no Rule of Five limit?
SELECT
    name, target, pic50, logp, logs, mw, tpsa, lipinski_violations, solubility_class, potency_class
FROM (
    SELECT /*+ REBALANCE(record_id) */ *
    FROM finite_compounds
    WHERE data_quality = 'validated' AND lipinski_compliant = 1 AND pic50 > 8 AND stored_pic50 > 8
)
ORDER BY pic50 DESC, record_id;

-- report: cross_target_comparison
-- How does each validated compound stand against the others of its target?
-- The order is by target, null last, and rank, in the terms in which the view is already sorted.
SELECT name, target, pic50, logp, target_avg_potency, potency_vs_target_avg, potency_rank
FROM potency_standings
ORDER BY no_target, target, part_no, pic50 DESC NULLS FIRST, record_id;

-- report: solubility_profile
-- How do the solubility classes differ in their other properties?
SELECT
    solubility_class,
    count(*) AS n_compounds,
    round(round(avg(logp), 10), 3) AS avg_logp,
    round(round(avg(pic50), 10), 3) AS avg_potency,
    round(round(avg(mw), 10), 1) AS avg_mw,
    count_if(lipinski_compliant = 1) AS n_lipinski_pass
FROM finite_compounds
GROUP BY solubility_class
ORDER BY avg_logp NULLS LAST, solubility_class;

-- report: outlier_report
-- Which compounds have an outlying value, and in which measure?
SELECT
    name, target, pic50, logp, logs, mw,
    if(pic50_outlier = 1, 'YES', '') AS pic50_flag,
    if(logp_outlier = 1, 'YES', '') AS logp_flag,
    if(logs_outlier = 1, 'YES', '') AS logs_flag,
    if(mw_outlier = 1, 'YES', '') AS mw_flag
FROM (
    SELECT /*+ REBALANCE(record_id) */ *
    FROM finite_compounds
    WHERE pic50_outlier = 1 OR logp_outlier = 1 OR logs_outlier = 1 OR mw_outlier = 1
)
ORDER BY name, record_id;

-- report: quality_metrics
-- The headline figures, from a single scan.
WITH totals AS (
    SELECT
        count(*) AS `Total Compounds`,
        sum(if(data_quality = 'validated', 1, 0)) AS `Validated Records`,
        sum(lipinski_compliant) AS `Lipinski Compliant`,
        sum(if(pic50 > 8, 1, 0)) AS `High Potency (>8.0)`,
        sum(pic50_outlier + logp_outlier + logs_outlier + mw_outlier) AS `Outliers Flagged`,
        count(DISTINCT target) AS `Unique Targets`
    FROM finite_compounds
)
SELECT metric, string(total) AS value
FROM totals
UNPIVOT INCLUDE NULLS (
    total FOR metric IN (
        `Total Compounds`, `Validated Records`, `Lipinski Compliant`,
        `High Potency (>8.0)`, `Outliers Flagged`, `Unique Targets`
    )
);
