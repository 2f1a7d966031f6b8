"""Delivered tables and their shapes.

Each delivered table arrives as one Parquet dataset named after it inside a source
folder (``<source_dir>/claims.parquet``). Column names keep the export's spelling.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The ten batch tables, in load order.
BATCH_TABLES = (
    "agents",
    "subscribers",
    "customers",
    "plans",
    "policies",
    "payments",
    "provider",
    "claims",
    "reimbursement",
    "rejected_claims",
)

STREAM_TABLE = "customer_stream"
ARCHIVE_TABLE = "landing_archives"

# Delivered column names per table, in order.
RAW_COLUMNS = {
    "agents": ("Agent_ID", "Name", "Agent_Email", "Phone"),
    "subscribers": ("Sub_ID", "Name", "Sub_Type", "Mail", "Phone"),
    "customers": ("Customer_ID", "Customer_Name", "Agent_ID", "Sub_ID", "Sex", "Birthdate",
                  "Family_Members", "Customers_Email", "Phone"),
    "plans": ("Plan_ID", "Inpatient_Care", "Outpatient_Care", "Prescription_Drugs",
              "Mental_Health_Care", "Dental_Care", "Vision_Care", "Deductible", "Coinsurance",
              "Out_Of_Pocket_Maximum", "Daily_Premium", "Payment_Type"),
    "policies": ("Policy_Number", "Customer_ID", "Plan_ID", "Policy_Start_Date", "Policy_End_Date",
                 "Daily_Premium", "Insurance_Coverage"),
    "payments": ("Payment_ID", "Policy_Number", "Transaction_Date", "Paid_Amount"),
    "provider": ("Provider_ID", "Provider_Name", "Phone"),
    "claims": ("Claim_Number", "Policy_Number", "Provider_ID", "Claim_Date", "Treatment",
               "Amount_Claimed"),
    "reimbursement": ("Claim_Number", "Reimbursement_Date", "Amount_Approved"),
    "rejected_claims": ("Rejection_ID", "Claim_Number", "Rejection_Date", "Reason"),
    "customer_stream": ("Customer_ID", "Activity_Timestamp", "EventProcessedUtcTime", "Heart_Rate",
                        "Total_Steps", "Calories"),
}


def table_path(source_dir: str, name: str) -> str:
    """Location of a delivered table inside a source folder."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one delivered table as it is."""
    return spark.read.parquet(table_path(source_dir, name))


class RawTables:
    """Lazy access to the delivered tables of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def state(self, name: str) -> str:
        """What tells one delivery of a table from another without reading its rows: the number,
        total size, names and dates of its files."""
        files = (self.spark.read.format("binaryFile").option("recursiveFileLookup", True)
                 .load(table_path(self.source_dir, name)))
        marks = F.xxhash64("path", "modificationTime", "length")
        row = files.agg(F.count("*"), F.sum("length"), F.bit_xor(marks)).first()
        return " ".join(map(str, row))

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_COLUMNS or name == ARCHIVE_TABLE:
            return self.table(name)
        raise AttributeError(name)
