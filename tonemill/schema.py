"""Class labels, keys and schemas shared by every job."""

# The labels are categorical, not ordinal: neutral does not rank above positive.
NEGATIVE = 0.0
POSITIVE = 1.0
NEUTRAL = 2.0
CLASSES = {"negative": NEGATIVE, "positive": POSITIVE, "neutral": NEUTRAL}

# The order of the lexicon counts in tables and feature vectors.
WORD_CLASSES = ("neutral", "positive", "negative")
WORD_COUNTS = tuple(f"{name}_word_counts" for name in WORD_CLASSES)

PROBABILITIES = tuple(f"p_{name}" for name in CLASSES)
WEIGHT_COLUMNS = [f"w_{name}" for name in CLASSES]

REVIEW_KEY = ("review_id", "date", "business_id")
REVIEW_COLUMNS = (
    "review_id",
    "body",
    "label",
    "user_id",
    "stars",
    "date",
    "business_id",
)

RAW_REVIEW = "review_id string, user_id string, business_id string, stars double, text string, date string"
DELIVERED_REVIEW = f"{RAW_REVIEW}, load_id bigint"
REVIEW = (
    "review_id string, body string, label double, user_id string, stars bigint, "
    "date timestamp, business_id string"
)
COUNTED_REVIEW = ", ".join([REVIEW, *(f"{name} bigint" for name in WORD_COUNTS)])
NEW_TEXT = "text_id bigint, body string, label_str string, sent_at timestamp"
MODEL_WEIGHTS = (
    "feature_id bigint, kind string, name string, idf double, "
    "w_negative double, w_positive double, w_neutral double"
)
