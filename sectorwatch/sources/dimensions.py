"""Fixed label tables offered by the dashboard's selectors.

They label codes; no job filters through them (COP and DEV are summarised but have
no label, and state codes are not checked against the list).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Sector selector: (label, code) pairs, in the dashboard's order.
SECTOR_LABELS = (
    ("Health", "HLH"),
    ("Agriculture", "AGR"),
    ("Environment Sector", "ENV"),
    ("Government", "GOV"),
    ("IT-Business", "BUS"),
    ("Media Sector", "MED"),
    ("Education", "EDU"),
    ("Non-profits NGO", "NGO"),
)

# State selector: the 50 US states and the District of Columbia with USPS codes.
STATE_LABELS = (
    ("Alabama", "AL"), ("Alaska", "AK"), ("Arizona", "AZ"), ("Arkansas", "AR"),
    ("California", "CA"), ("Colorado", "CO"), ("Connecticut", "CT"), ("Delaware", "DE"),
    ("District of Columbia", "DC"), ("Florida", "FL"), ("Georgia", "GA"), ("Hawaii", "HI"),
    ("Idaho", "ID"), ("Illinois", "IL"), ("Indiana", "IN"), ("Iowa", "IA"),
    ("Kansas", "KS"), ("Kentucky", "KY"), ("Louisiana", "LA"), ("Maine", "ME"),
    ("Maryland", "MD"), ("Massachusetts", "MA"), ("Michigan", "MI"), ("Minnesota", "MN"),
    ("Mississippi", "MS"), ("Missouri", "MO"), ("Montana", "MT"), ("Nebraska", "NE"),
    ("Nevada", "NV"), ("New Hampshire", "NH"), ("New Jersey", "NJ"), ("New Mexico", "NM"),
    ("New York", "NY"), ("North Carolina", "NC"), ("North Dakota", "ND"), ("Ohio", "OH"),
    ("Oklahoma", "OK"), ("Oregon", "OR"), ("Pennsylvania", "PA"), ("Rhode Island", "RI"),
    ("South Carolina", "SC"), ("South Dakota", "SD"), ("Tennessee", "TN"), ("Texas", "TX"),
    ("Utah", "UT"), ("Vermont", "VT"), ("Virginia", "VA"), ("Washington", "WA"),
    ("West Virginia", "WV"), ("Wisconsin", "WI"), ("Wyoming", "WY"),
)

STATE_CODES = tuple(code for _, code in STATE_LABELS)

_LABEL_SCHEMA = "label string, code string"


def sector_labels(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(SECTOR_LABELS), _LABEL_SCHEMA)


def state_labels(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(STATE_LABELS), _LABEL_SCHEMA)
