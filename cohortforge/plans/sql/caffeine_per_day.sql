-- Caffeine drinks per day: coffee plus cola, skipping a missing term, NULL when both are missing.
SELECT row_ord, CASE WHEN coalesce((CASE WHEN isnan(cups_coffee) THEN NULL ELSE cups_coffee END), (CASE WHEN isnan(cans_cola) THEN NULL ELSE cans_cola END)) IS NOT NULL
    THEN coalesce((CASE WHEN isnan(cups_coffee) THEN NULL ELSE cups_coffee END), 0) + coalesce((CASE WHEN isnan(cans_cola) THEN NULL ELSE cans_cola END), 0) END AS caffeine
FROM visits
