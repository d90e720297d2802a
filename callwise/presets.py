"""Fixed vocabularies and constants of the term-deposit campaign domain.

Column names follow the contact log: ``.`` in the source dictionary becomes ``_`` and
``default`` becomes ``credit_default``.
"""

from __future__ import annotations

# The ten categorical model inputs, in encoding order.
CATEGORICAL_INPUTS = [
    "job", "marital", "education", "credit_default", "housing",
    "loan", "contact", "month", "day_of_week", "poutcome",
]

# The nine numeric model inputs, in encoding order.
NUMERIC_INPUTS = [
    "age", "campaign", "pdays", "previous", "emp_var_rate",
    "cons_price_idx", "cons_conf_idx", "euribor3m", "nr_employed",
]

# All 19 model inputs in the order of the contact table.
MODEL_INPUTS = [
    "age", "job", "marital", "education", "credit_default", "housing", "loan",
    "contact", "month", "day_of_week", "campaign", "pdays", "previous", "poutcome",
    "emp_var_rate", "cons_price_idx", "cons_conf_idx", "euribor3m", "nr_employed",
]

# Numeric columns profiled by summaries and correlations (model inputs plus duration).
PROFILE_NUMERICS = [
    "age", "duration", "campaign", "pdays", "previous", "emp_var_rate",
    "cons_price_idx", "cons_conf_idx", "euribor3m", "nr_employed",
]

# What is known of a client, and how and when the client was called.
CLIENT_TRAITS = ["age", "job", "marital", "education", "credit_default", "housing", "loan"]
CAMPAIGN_TRAITS = ["contact", "month", "day_of_week", "campaign", "pdays", "previous", "poutcome"]

# Feature sets used by the models.
TOP7 = ["euribor3m", "age", "campaign", "nr_employed", "pdays", "emp_var_rate", "cons_conf_idx"]
TOP12 = [
    "emp_var_rate", "cons_price_idx", "month", "contact", "euribor3m", "nr_employed",
    "pdays", "day_of_week", "poutcome", "previous", "job", "cons_conf_idx",
]
MANUAL5 = ["age", "campaign", "education", "job", "previous"]
PRESET_FEATURES = {"top7": TOP7, "top12": TOP12}

# Blend weights of the call-count, top-feature and all-feature model scores.
BLEND_WEIGHTS = {"call": 0.15, "top": 0.50, "all": 0.35}

# Decision thresholds per preset: call model, top-feature model (also the blend), all-feature model.
PRESET_THRESHOLDS = {
    "top7": {"call": 0.10, "top": 0.40, "all": 0.50},
    "top12": {"call": 0.50, "top": 0.20, "all": 0.50},
}

# Columns that only exist after the call and leak the outcome.
LEAKAGE_COLUMNS = ["duration"]

# "Never contacted before" markers of pdays in the current and the older layout.
PDAYS_NEVER = 999
LEGACY_PDAYS_NEVER = -1

# Age groups: left-closed bins [18,25) ... [75,100) with their display labels.
AGE_EDGES = [18, 25, 35, 45, 55, 65, 75, 100]
AGE_LABELS = ["18-25", "26-35", "36-45", "46-55", "56-65", "66-75", "76+"]

# Call-count brackets: right-closed bins (0,1] ... (10,20], then everything above 20.
CALL_EDGES = [0, 1, 2, 3, 5, 10, 20]
CALL_LABELS = [
    "1 contact", "2 contacts", "3 contacts", "4-5 contacts",
    "6-10 contacts", "11-20 contacts", "21+ contacts",
]

# Drops from the peak rate, in percent, that the stop-rule table reports.
REDUCTION_PCTS = [5, 15, 29, 36]

# Call counts probed by the call advice table.
ADVICE_PROBES = [1, 3, 5, 10]

# Cell texts read as missing in uploaded prospect files (exact, case-sensitive).
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Columns of an uploaded prospect line besides the 19 inputs.
PROSPECT_EXTRA_COLUMNS = ["ext_ref", "notes"]

# Errors shown to the uploader per batch.
SHOWN_ERRORS = 50

# Names users know for renamed columns, restored in written files.
SOURCE_NAMES = {
    "credit_default": "default",
    "emp_var_rate": "emp.var.rate",
    "cons_price_idx": "cons.price.idx",
    "cons_conf_idx": "cons.conf.idx",
    "nr_employed": "nr.employed",
}
