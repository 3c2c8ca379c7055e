-- Every validated compound with its potency rank in its target, and its distance from the target's
-- mean. Ties share a rank, and unknown potency ranks first. An infinite measure is unknown.
--
-- The figures are those of RANK() and AVG() OVER (PARTITION BY target), which would take a whole
-- target through one task. Here a target is cut into parts, and each is finished on its own.
--
-- The compounds are shuffled once, into ranges of (no_target, target, part_no). That is the
-- order of target and rank, so a report that sorts by these columns does not shuffle them again.
WITH validated AS (
    SELECT
        record_id, name, target,
        if(abs(pic50) < double('inf'), pic50, NULL) AS pic50,
        if(abs(logp) < double('inf'), logp, NULL) AS logp,
        if(abs(logs) < double('inf'), logs, NULL) AS logs,
        lipinski_compliant
    FROM {compounds}
    WHERE data_quality = 'validated'
),
-- A slice holds potencies within 0.01% of each other. The more potent, the lower its number, and
-- that of unknown potency is lower than any other.
sliced AS (
    SELECT
        *, int(nvl(-signum(pic50) * rint((ln(abs(pic50) + 5e-324D) + 745) * 10000), -2e7)) AS slice
    FROM validated
),
levels AS (
    SELECT target, slice, pic50, count(*) AS n FROM sliced GROUP BY target, slice, pic50
),
-- A slice is one part, number 0, down to its first large tie. Such a tie is spread over several
-- parts, and one more holds whatever lies between it and the next.
large_ties AS (
    SELECT
        target, slice, pic50, n_parts,
        (sum(n_parts + 1) OVER down_the_slice) - n_parts AS first_part,
        lead(pic50, 1, double('-inf')) OVER down_the_slice AS next_pic50
    FROM (
        SELECT target, slice, pic50, least(n DIV 20000 + 1, 65536) AS n_parts
        FROM levels
        WHERE n >= 20000
        ORDER BY n DESC, target, pic50
        LIMIT 10000
    )
    WINDOW down_the_slice AS (PARTITION BY target, slice ORDER BY pic50 DESC)
),
placed AS (
    SELECT /*+ BROADCAST(tie) */
        own.*,
        nvl(first_part + if(own.pic50 < tie.pic50, n_parts, pmod(hash(record_id), n_parts)), 0)
            AS part
    FROM sliced AS own
    LEFT JOIN large_ties AS tie
        ON own.target <=> tie.target AND own.slice <=> tie.slice
        AND (own.pic50 IS NULL OR own.pic50 <= tie.pic50 AND own.pic50 > tie.next_pic50)
),
-- A run is all the parts of a large tie, or any other part by itself.
runs AS (
    SELECT /*+ BROADCAST(tie) */
        own.target, own.slice,
        nvl(first_part + if(own.pic50 < tie.pic50, n_parts, 0), 0) AS from_part,
        nvl(first_part + if(own.pic50 < tie.pic50, n_parts, n_parts - 1), 0) AS to_part,
        sum(n) AS n,
        sum(own.pic50 * n) AS total
    FROM levels AS own
    LEFT JOIN large_ties AS tie
        ON own.target <=> tie.target AND own.slice <=> tie.slice
        AND (own.pic50 IS NULL OR own.pic50 <= tie.pic50 AND own.pic50 > tie.next_pic50)
    GROUP BY ALL
),
-- Only a target's runs meet in one place. They give each part an opening row with the number of
-- more potent compounds and the target's mean.
openings AS (
    SELECT
        target, slice, from_part, to_part,
        sum(n) OVER (PARTITION BY target ORDER BY slice, from_part) - n AS n_above,
        sum(total) OVER whole_target / sum(nvl2(total, n, NULL)) OVER whole_target AS mean
    FROM runs
    WINDOW whole_target AS (PARTITION BY target)
),
-- part_no orders the parts of a whole target. A slice has far fewer than 2^32 of them.
compounds_and_openings AS (
    SELECT /*+ REPARTITION_BY_RANGE(no_target, target, part_no) */
        * EXCEPT (slice, part), target IS NULL AS no_target, slice * 4294967296 + part AS part_no
    FROM (
        SELECT *, NULL AS n_above, NULL AS mean
        FROM placed
        UNION ALL
        SELECT
            NULL, NULL, target, NULL, NULL, NULL, NULL,
            slice, explode(sequence(from_part, to_part)), n_above, mean
        FROM openings
    )
),
-- The opening row comes first. This sort also serves the ranks and a report's order of ties.
opened AS (
    SELECT
        *,
        first(n_above) OVER down_the_part AS n_above_part,
        first(round(round(mean, 10), 3)) OVER down_the_part AS target_avg_potency,
        round(round(pic50 - first(mean) OVER down_the_part, 10), 3) AS potency_vs_target_avg
    FROM compounds_and_openings
    WINDOW down_the_part AS (
        PARTITION BY no_target, target, part_no
        ORDER BY pic50 DESC NULLS FIRST, record_id, n_above NULLS LAST
        ROWS UNBOUNDED PRECEDING
    )
)
SELECT
    record_id, name, target, pic50, logp, logs, lipinski_compliant,
    n_above_part + rank() OVER by_potency AS potency_rank,
    target_avg_potency, potency_vs_target_avg, no_target, part_no
FROM opened
WHERE n_above IS NULL
WINDOW by_potency AS (PARTITION BY no_target, target, part_no ORDER BY pic50 DESC NULLS FIRST)
