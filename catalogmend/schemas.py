"""Declared schemas, status codes and outcome names of the file-catalog repair.

Every table is read under one of these schemas instead of an inferred one, so a
file written with a wider or narrower type fails loudly at read time rather than
changing the meaning of a join key.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# File catalog: one row per stored file of a workspace. (workspace_id, file_id) is the key.
FILE_CATALOG = StructType(
    [
        StructField("workspace_id", IntegerType()),
        StructField("file_id", LongType()),
        StructField("document_id", LongType()),
        StructField("file_type", IntegerType()),
        StructField("filename", StringType()),
        StructField("location", StringType()),
        StructField("file_size", LongType()),
        StructField("created_on", TimestampType()),
    ]
)

# The catalog columns a repair reads.
CATALOG_SCAN_COLUMNS = ["workspace_id", "file_id", "document_id", "file_type", "filename", "location"]

# Documents of all workspaces; saved-search predicates are written over these columns.
CASE_DOCUMENTS = StructType(
    [
        StructField("workspace_id", IntegerType()),
        StructField("document_id", LongType()),
        StructField("control_number", StringType()),
        StructField("custodian", StringType()),
        StructField("lang", StringType()),
        StructField("n_pages", IntegerType()),
        StructField("collected_on", TimestampType()),
        StructField("title", StringType()),
    ]
)

# Leading bytes of stored files, keyed by their exact storage path.
FILE_BLOBS = StructType(
    [
        StructField("location", StringType()),
        StructField("content", BinaryType()),
    ]
)

# Work list of repair jobs: files listed for a job and how far each got.
WORKLIST = StructType(
    [
        StructField("workspace_id", IntegerType()),
        StructField("job_id", IntegerType()),
        StructField("file_id", LongType()),
        StructField("filename", StringType()),
        StructField("location", StringType()),
        StructField("status", IntegerType()),
    ]
)

SAVED_SEARCHES = StructType(
    [
        StructField("workspace_id", IntegerType()),
        StructField("search_id", IntegerType()),
        StructField("search_name", StringType()),
        StructField("predicate", StringType()),
    ]
)

REPAIR_REQUESTS = StructType(
    [
        StructField("workspace_id", IntegerType()),
        StructField("job_id", IntegerType()),
        StructField("search_id", IntegerType()),
        StructField("created_on", TimestampType()),
    ]
)

# One row per candidate file: the central result of a repair job.
RENAME_PLAN = StructType(
    [
        StructField("workspace_id", IntegerType()),
        StructField("job_id", IntegerType()),
        StructField("file_id", LongType()),
        StructField("filename", StringType()),
        StructField("location", StringType()),
        StructField("header_hex", StringType()),
        StructField("extension", StringType()),
        StructField("new_filename", StringType()),
        StructField("outcome", StringType()),
    ]
)

PATH_HEADERS = StructType(
    [
        StructField("path", StringType()),
        StructField("header", BinaryType()),
        StructField("read_error", BooleanType()),
    ]
)

TABLE_SCHEMAS = {
    "file_catalog": FILE_CATALOG,
    "case_documents": CASE_DOCUMENTS,
    "file_blobs": FILE_BLOBS,
    "worklist": WORKLIST,
    "saved_searches": SAVED_SEARCHES,
    "repair_requests": REPAIR_REQUESTS,
}

# Work-list status codes.
PENDING = 0  # listed, not yet taken
IN_BATCH = 1  # taken into a batch that has not finished
STAGED = 3  # new name written to the list, not yet to the catalog
APPLIED = 4  # new name in the catalog, row not yet deleted
PARKED = 5  # cannot be repaired; kept so that no later batch picks it again

# Outcomes of one candidate, besides the detected extension itself.
UNREADABLE = "unreadable"
NAME_TOO_LONG = "name_too_long"
UNKNOWN = "unknown"
REJECT_OUTCOMES = (UNREADABLE, NAME_TOO_LONG)

# Image file types: 1 image, 3 produced image.
IMAGE_FILE_TYPES = (1, 3)

# Longest file name, in UTF-16 code units, that a work list can hold.
MAX_NAME_LENGTH = 200
# Longest storage path, in UTF-16 code units, that a work list can hold.
MAX_LOCATION_LENGTH = 2000

# Files per capped batch.
DEFAULT_BATCH_SIZE = 5000

# Bytes of each stored file that format detection looks at.
HEADER_BYTES = 8

CATALOG_KEY = ["workspace_id", "file_id"]
DOCUMENT_KEY = ["workspace_id", "document_id"]
JOB_KEY = ["workspace_id", "job_id"]
WORKLIST_KEY = ["workspace_id", "job_id", "file_id"]
