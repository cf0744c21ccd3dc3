"""Explicit schemas of the input tables, so no job pays for type inference."""

from pyspark.sql import types as T

ATTENDEES = T.StructType([
    T.StructField("pi_id", T.StringType()),
    T.StructField("pi_name", T.StringType()),
    T.StructField("pi_table", T.StringType()),
    T.StructField("pi_test", T.StringType()),
])

SEATING = T.StructType([
    T.StructField("pi_id", T.StringType()),
    T.StructField("pi_name", T.StringType()),
    T.StructField("pi_table", T.StringType()),
])

REPORTS = T.StructType([
    T.StructField("pi_id", T.StringType()),
    T.StructField("pi_test", T.StringType()),
    T.StructField("reported_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

CUSTOMERS = T.StructType([
    T.StructField("CustID", T.LongType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Age", T.IntegerType()),
    T.StructField("Address", T.StringType()),
    T.StructField("Salary", T.DoubleType()),
])

PURCHASES = T.StructType([
    T.StructField("TransID", T.LongType()),
    T.StructField("CustID", T.LongType()),
    T.StructField("TransTotal", T.DoubleType()),
    T.StructField("TransNumItems", T.IntegerType()),
    T.StructField("TransDesc", T.StringType()),
    T.StructField("TransTime", T.TimestampType()),
])

UPLOAD_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

CUSTOMER_RECORDS = T.StructType([T.StructField("record_id", T.LongType()), *CUSTOMERS.fields,
                                 T.StructField("updated_at", T.TimestampType())])

PURCHASE_FEED = T.StructType([
    T.StructField("TransID", T.LongType()),
    T.StructField("TransTotal", T.DoubleType()),
    T.StructField("TransTime", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

TABLES = {
    "attendees": ATTENDEES,
    "seating": SEATING,
    "reports": REPORTS,
    "customers": CUSTOMERS,
    "purchases": PURCHASES,
    "upload_lines": UPLOAD_LINES,
    "customer_records": CUSTOMER_RECORDS,
    "purchase_feed": PURCHASE_FEED,
}

ROSTER_COLUMNS = ["pi_id", "pi_name", "pi_table", "pi_test"]
SEATING_COLUMNS = ["pi_id", "pi_name", "pi_table"]
PURCHASE_COLUMNS = [f.name for f in PURCHASES.fields]
CUSTOMER_COLUMNS = [f.name for f in CUSTOMERS.fields]
