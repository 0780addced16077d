"""Column names and schemas of the card-payment tables.

The library works on any table with numeric features and a binary label, but
these names are the defaults used throughout: 28 anonymised components, the
payment amount, and the label ``Class`` (1 fraud, 0 normal).
"""

from __future__ import annotations

from pyspark.sql import types as T

LABEL = "Class"
ID = "id"
AMOUNT = "Amount"

# The 28 anonymised components, then the amount: the model's feature order.
COMPONENTS = [f"V{i}" for i in range(1, 29)]
FEATURES = COMPONENTS + [AMOUNT]

# Variables of the correlation matrix: the features, then the label.
VARIABLES = FEATURES + [LABEL]

# The five features the ingest profile correlates with the label.
PROFILE_FEATURES = ["V1", "V2", "V3", "V4", AMOUNT]

# Landing columns carried by the staged table next to the analysis columns.
LANDING = ["merchant_id", "txn_ts", "load_ts", "src_file"]

# The row-label column of a saved wide correlation matrix.
MATRIX_KEY = "Fitur"

FRAUD_NAME = "Fraud (Class 1)"
NORMAL_NAME = "Normal (Class 0)"

TRANSACTION_SCHEMA = T.StructType(
    [T.StructField(ID, T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in FEATURES]
    + [T.StructField(LABEL, T.IntegerType())]
)

STAGED_SCHEMA = T.StructType(
    TRANSACTION_SCHEMA.fields
    + [
        T.StructField("merchant_id", T.LongType()),
        T.StructField("txn_ts", T.TimestampType()),
        T.StructField("load_ts", T.TimestampType()),
        T.StructField("src_file", T.StringType()),
    ]
)

CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

PARSED_CSV_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + TRANSACTION_SCHEMA.fields
)

SCORES_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField(ID, T.LongType()),
        T.StructField(LABEL, T.IntegerType()),
        T.StructField("margin", T.DoubleType()),
        T.StructField("probability", T.DoubleType()),
        T.StructField("prediction", T.IntegerType()),
    ]
)

MODEL_TERMS_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("coefficient", T.DoubleType()),
    ]
)

INTERCEPT = "intercept"
