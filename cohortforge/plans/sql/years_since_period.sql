-- Years from the last menstrual period to the sleep study date.
SELECT row_ord, datediff('day', last_period_date, psg_date) / 365.25 AS time_since_last_period FROM visits
