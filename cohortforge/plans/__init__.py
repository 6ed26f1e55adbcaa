"""Release plans: operators composed into the datasets of one cohort release."""
