"""Fixed vocabularies and thresholds of the customer domain.

Values here must match the business definitions exactly; they are kept in
one place and passed to operators as defaults so callers can override them.
"""

# Canonical spellings of the cleaned text columns.
GENDERS = ["Male", "Female", "Non-binary"]
DEVICES = ["Android", "iOS", "KaiOS"]

# The ten merchant spend categories, canonical spelling.
SPEND_CATEGORIES = [
    "Dining", "Utilities", "Online Shopping", "Transit", "Health",
    "Leisure", "Trips", "Apparel", "Gadgets", "Money Transfer",
]

# Income class bins, right-closed: (lower, upper] -> class.
INCOME_CLASS_BINS = [
    (0.0, 8000.0, "E"),
    (8000.0, 20000.0, "D"),
    (20000.0, 60000.0, "C"),
    (60000.0, 150000.0, "B"),
    (150000.0, 1_000_000_000.0, "A"),
]
INCOME_CLASSES = ["A", "B", "C", "D", "E"]

# Plausible age range.
AGE_MIN, AGE_MAX = 18, 90

# Segment names of the naming rule, in rule order; the last is the fallback.
HIGH_VALUE = "High-Value Digital Natives"
YOUNG_PROFESSIONALS = "Young Professionals"
RURAL_REMITTANCE = "Rural Remittance Users"
SENIOR_SAVERS = "Senior Savers"
DEFAULT_SEGMENT = "Budget-Conscious Families"

# Catalogue order of the campaign segments (fallback position = cluster mod 5).
CAMPAIGN_ORDER = [
    "High-Value Digital Natives", "Young Professionals", "Budget-Conscious Families",
    "Senior Savers", "Rural Remittance Users",
]

# Advisor question intents in priority order with their keywords (substring match
# on the lower-cased text); anything else is "help".
INTENT_KEYWORDS = [
    ("trend", ["trend", "rising", "growing", "hot", "popular", "next trend", "upcoming"]),
    ("churn", ["churn", "leave", "retain", "at risk", "losing", "drop"]),
    ("product", ["want", "need", "product", "feature", "launch", "recommend", "suggest", "new"]),
    ("region", ["region", "area", "geography", "city", "location", "where"]),
    ("forecast", ["forecast", "next month", "predict", "future", "projection", "estimate"]),
    ("high_income", ["high income", "wealthy", "premium", "rich", "affluent", "high value"]),
    ("campaign", ["campaign", "marketing", "advertis", "promote", "ads"]),
]
FALLBACK_INTENT = "help"

# Clustering feature groups, in feature order.
FEATURE_GROUPS = [
    ("demographic", ["age", "gender", "income_class", "monthly_income"]),
    ("geographic", ["region"]),
    ("behavioral", ["monthly_transactions", "avg_transaction_amount", "wallet_balance", "app_usage_days"]),
    ("psychographic", ["lifestyle", "device"]),
]
# Features that count only if they vary after filtering.
MUST_VARY = ["region", "lifestyle", "device"]
TEXT_FEATURES = ["gender", "income_class", "region", "lifestyle", "device"]
MIN_CUSTOMERS_TO_CLUSTER = 50
MIN_FEATURES = 2

# Explorer column order: preferred columns first.
EXPLORER_PREFERRED = [
    "age", "gender", "region", "city", "income_class", "monthly_income",
    "monthly_transactions", "avg_transaction_amount", "wallet_balance", "lifestyle",
    "device", "app_usage_days", "churn_risk", "top_category", "segment_name",
]
EXPLORER_HIDDEN = ["cluster", "pca_x", "pca_y"]
EXPLORER_EXTRA_CAP = 10
EXPLORER_SHOWN = 500
EXPLORER_SORT_COLUMNS = ["monthly_income", "monthly_transactions", "churn_risk", "wallet_balance", "age"]

# Forecast band: +/- 1.96 * 0.4 * sigma around the trend line; one step is 30 days.
BAND_Z = 1.96
BAND_SCALE = 0.4
STEP_DAYS = 30
DEFAULT_HORIZON = 6

# Churn alert threshold on a segment's mean churn risk.
HIGH_CHURN = 0.5
