-- Agreement of first and last scoring of epochs that were scored again, per scorer.
WITH ranked AS (
    SELECT recording_id, epoch, scored_at, CASE WHEN upper(trim(stage)) IN ('W', 'N1', 'N2', 'N3', 'R') THEN upper(trim(stage)) END AS stage,
           row_number() OVER (PARTITION BY recording_id, epoch ORDER BY scored_at, sleep_epochs.stage NULLS LAST) AS from_first,
           row_number() OVER (PARTITION BY recording_id, epoch ORDER BY scored_at DESC, sleep_epochs.stage NULLS LAST) AS from_last
    FROM sleep_epochs
), pairs AS (
    SELECT scorer, a.stage AS first, b.stage AS last
    FROM ranked a JOIN ranked b ON a.recording_id = b.recording_id AND a.epoch = b.epoch AND a.from_first = 1 AND b.from_last = 1
    LEFT JOIN recordings r ON r.recording_id = a.recording_id
    WHERE a.scored_at <> b.scored_at AND a.stage IS NOT NULL AND b.stage IS NOT NULL
), sizes AS (
    SELECT scorer, count(*) AS n_epochs, avg((first = last)::INT) AS p FROM pairs GROUP BY scorer
), chance AS (
    SELECT s.scorer, sum((SELECT count(*) FROM pairs WHERE scorer IS NOT DISTINCT FROM s.scorer AND first = stage) / n_epochs
                         * (SELECT count(*) FROM pairs WHERE scorer IS NOT DISTINCT FROM s.scorer AND last = stage) / n_epochs) AS e
    FROM sizes s, (VALUES ('W'), ('N1'), ('N2'), ('N3'), ('R')) stages(stage) GROUP BY s.scorer
)
SELECT sizes.scorer, n_epochs, 100 * p AS agreement_pct, CASE WHEN e < 1 THEN (p - e) / (1 - e) END AS kappa
FROM sizes JOIN chance ON sizes.scorer IS NOT DISTINCT FROM chance.scorer
