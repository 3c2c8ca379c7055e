-- Every validated compound's potency rank within its target.
SELECT * EXCEPT (target_avg_potency, potency_vs_target_avg, no_target, part_no)
FROM {potency_standings}
