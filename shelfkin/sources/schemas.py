"""Input table schemas."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_LONG = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_TIME = TimestampType()
_FLOATS = ArrayType(FloatType())


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Invoice fields, in file order.
INVOICE_FIELDS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)
_TRIP_FIELDS = {
    "tpep_pickup_datetime": _TIME,
    "tpep_dropoff_datetime": _TIME,
    "trip_distance": _DOUBLE,
    "fare_amount": _DOUBLE,
    "pickup_zip": _LONG,
    "dropoff_zip": _LONG,
}

TRIP_FILE_SCHEMA = _schema(row_index=_LONG, **_TRIP_FIELDS)

TABLE_SCHEMAS = {
    "invoice_lines": _schema(line_id=_LONG, **dict.fromkeys(INVOICE_FIELDS, _TEXT)),
    "taxi_trips": _schema(trip_id=_LONG, **_TRIP_FIELDS, received_at=_TIME),
    "upload_lines": _schema(
        file_name=_TEXT, line_no=_LONG, folder=_TEXT, line_text=_TEXT
    ),
    "stop_words": _schema(stopword=_TEXT),
    "word_vectors": _schema(word=_TEXT, vector=_FLOATS),
    "listings": _schema(listing_id=_LONG, batch_no=_INT, body=_TEXT),
    "search_queries": _schema(query_id=_LONG, asked_at=_TIME, query_text=_TEXT),
    "category_texts": _schema(category_id=_LONG, category_text=_TEXT),
    "text_pairs": _schema(pair_id=_LONG, left_text=_TEXT, right_text=_TEXT),
    "token_states": _schema(
        text_id=_LONG, token_pos=_INT, token=_TEXT, hidden_state=_FLOATS
    ),
    "regression_evals": _schema(
        eval_id=_LONG, target=_DOUBLE, prediction=_DOUBLE, baseline_prediction=_DOUBLE
    ),
    "classifier_evals": _schema(
        eval_id=_LONG, model_name=_TEXT, target=_INT, prediction=_INT, score=_DOUBLE
    ),
    "encoder_files": _schema(file_name=_TEXT, content=BinaryType()),
}
