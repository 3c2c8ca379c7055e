-- Compounds, mean properties and Rule of Five compliance per target.
-- Cleaning keeps infinite measurements, so the means leave them out.
SELECT
    target,
    count(*) AS n_compounds,
    round(round(avg(if(abs(pic50) < double('inf'), pic50, NULL)), 10), 3) AS avg_pic50,
    round(round(avg(if(abs(logp) < double('inf'), logp, NULL)), 10), 3) AS avg_logp,
    round(round(avg(if(abs(logs) < double('inf'), logs, NULL)), 10), 3) AS avg_logs,
    round(round(avg(if(abs(mw) < double('inf'), mw, NULL)), 10), 1) AS avg_mw,
    sum(lipinski_compliant) AS n_lipinski_compliant,
    round(round(sum(lipinski_compliant) * 100 / count(*), 10), 1) AS pct_lipinski
FROM {compounds}
GROUP BY target
