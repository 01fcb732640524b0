"""Schemas and fixed values of the incident data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Borough names in the order of their one-digit entry codes 1..5.
BOROUGHS = ("BROOKLYN", "MANHATTAN", "BRONX", "QUEENS", "STATEN ISLAND")

# Map coordinates written by document import and by manual entry.
IMPORT_COORDS = (980061, 200006)
ENTRY_COORDS = (123, 456)

# Key written when a label or an id cannot be resolved.
UNKNOWN_ID = -1

DEFAULT_YEAR = 2012
DEFAULT_CATEGORY = "grand larceny"

# The original evolution report selected grand larcenies as description ids below this bound.
COMPAT_DESCRIPTION_ID_BOUND = 44

# Day document layout: root, header and crime element names.
DOCUMENT_ROOT = "resultats"
HEADER_TAG = "date"
CRIME_TAG = "crime"
CRIME_FIELDS = ("borough", "desc_crime", "desc_specificity", "jurisdiction")

CRIME = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("coord_x", T.IntegerType()),
        T.StructField("coord_y", T.IntegerType()),
        T.StructField("crime_description_id", T.IntegerType()),
        T.StructField("jurisdiction_id", T.IntegerType()),
    ]
)

TYPED_CRIME = T.StructType(
    [T.StructField("date", T.DateType())] + [f for f in CRIME.fields if f.name != "date"]
)

CRIME_DESCRIPTION = T.StructType(
    [
        T.StructField("id", T.IntegerType(), False),
        T.StructField("description", T.StringType(), False),
        T.StructField("desc_specificity", T.StringType(), False),
    ]
)

JURISDICTION = T.StructType(
    [T.StructField("id", T.IntegerType(), False), T.StructField("name", T.StringType(), False)]
)

DAY_DOCUMENTS = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("content", T.StringType(), False),
        T.StructField("modified_at", T.TimestampType(), False),
    ]
)

CRIME_ENTRIES = T.StructType(
    [
        T.StructField("entry_id", T.LongType(), False),
        T.StructField("entered_at", T.TimestampType(), False),
        T.StructField("date", T.StringType()),
        T.StructField("borough_code", T.StringType()),
        T.StructField("crime_description_id", T.StringType()),
        T.StructField("jurisdiction_id", T.StringType()),
    ]
)

DOCUMENT_CRIME = T.StructType([T.StructField(name, T.StringType()) for name in CRIME_FIELDS])
