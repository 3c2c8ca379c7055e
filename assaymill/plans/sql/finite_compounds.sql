-- The table as reports read it. Cleaning keeps infinite measurements and gives them a class; here
-- they are unknown and have none. Compliance and the outlier flags stay as they were stored.
SELECT
    * EXCEPT (pic50, logp, logs, mw, tpsa, solubility_class, potency_class),
    if(abs(pic50) < double('inf'), pic50, NULL) AS pic50,
    if(abs(logp) < double('inf'), logp, NULL) AS logp,
    if(abs(logs) < double('inf'), logs, NULL) AS logs,
    if(abs(mw) < double('inf'), mw, NULL) AS mw,
    if(abs(tpsa) < double('inf'), tpsa, NULL) AS tpsa,
    if(abs(logs) < double('inf'), solubility_class, NULL) AS solubility_class,
    if(abs(pic50) < double('inf'), potency_class, NULL) AS potency_class,
    -- Unlike one on pic50, a condition on this column reaches the Parquet files.
    pic50 AS stored_pic50
FROM {compounds}
