"""Constants shared by all jobs: keys, labels, statuses and feature table columns."""

COURSE_KEY = ["code_module", "code_presentation"]
ENROLMENT_KEY = [*COURSE_KEY, "id_student"]

AT_RISK = "At_Risk"
GOOD = "Good"
# A label's index is its numeric target.
CLASS_LABELS = [AT_RISK, GOOD]
# Maps each recognised final result to its class label.
OUTCOME_LABELS = {
    "Distinction": GOOD,
    "Pass": GOOD,
    "Fail": AT_RISK,
    "Withdrawn": AT_RISK,
}
DECISION_THRESHOLD = 0.5

SUCCESS = "success"
ERROR = "error"
REJECTED = "rejected"

UNKNOWN_LEVEL = "Unknown"

# Categorical and numeric columns of the feature table, in schema order.
DEMOGRAPHIC_COLUMNS = [
    "gender",
    "region",
    "highest_education",
    "imd_band",
    "age_band",
    "disability",
]
CATEGORICAL_COLUMNS = [*COURSE_KEY, *DEMOGRAPHIC_COLUMNS]
BACKGROUND_FEATURES = [
    "num_of_prev_attempts",
    "studied_credits",
    "module_presentation_length",
    "date_registration",
]
SUBMISSION_FEATURES = [
    "assessment_submitted_count",
    "assessment_mean_score",
    "assessment_min_score",
    "assessment_max_score",
    "assessment_late_count",
    "assessment_banked_count",
    "assessment_weighted_score",
]
CLICK_FEATURES = [
    "vle_total_clicks",
    "vle_interaction_count",
    "vle_first_click_day",
    "vle_last_click_day",
    "vle_clicks_before_start",
    "vle_clicks_first_30_days",
    "vle_clicks_first_60_days",
    "vle_active_days",
    "vle_avg_clicks_per_active_day",
]
NUMERIC_FEATURES = [*BACKGROUND_FEATURES, *SUBMISSION_FEATURES, *CLICK_FEATURES]
