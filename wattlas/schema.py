"""The record of one commune and year, and the vocabularies that the reports print.

A value is *missing* if it is null or NaN, and a row is *complete* if none of its 41 ``FIELDS``
is missing. Most analyses start with ``dropna(subset=FIELDS)``, which keeps the complete rows.
Codes are text, so that leading zeros survive, and are always compared exactly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT_FIELDS = [
    "commune_name",
    "commune_code",
    "group_name",
    "group_code",
    "group_type",
    "department_name",
    "department",
    "region_name",
    "region_code",
]

SECTOR_MEASURES = [
    "res_sites",
    "res_total_mwh",
    "res_avg_mwh",
    "pro_sites",
    "pro_total_mwh",
    "pro_avg_mwh",
    "agri_sites",
    "agri_total_mwh",
    "ind_sites",
    "ind_total_mwh",
    "ter_sites",
    "ter_total_mwh",
    "other_sites",
    "other_total_mwh",
]

# Percent of dwellings by floor area, from the smallest to the largest.
SURFACE_SHARES = [
    "surface_lt30_pct",
    "surface_mid1_pct",
    "surface_mid2_pct",
    "surface_mid3_pct",
    "surface_80_100_pct",
    "surface_gt100_pct",
]

# Percent of main homes by construction period, from the oldest to the newest.
BUILT_SHARES = [
    "built_pre1919_pct",
    "built_1919_1945_pct",
    "built_1946_1970_pct",
    "built_1971_1990_pct",
    "built_1991_2005_pct",
    "built_2006_2010_pct",
    "built_post2011_pct",
]

CENSUS_MEASURES = [
    "population",
    "collective_housing_pct",
    "main_residence_pct",
    *SURFACE_SHARES,
    *BUILT_SHARES,
    "electric_heating_pct",
]

MEASURES = [*SECTOR_MEASURES, *CENSUS_MEASURES]
FIELDS = ["year", *TEXT_FIELDS, *MEASURES]
GEO_COLUMNS = ["geo_shape", "geo_point"]

# What the usual header of an export file calls the fields and the geometry, in their order.
HEADER_NAMES = [
    "Année",
    "Commune",
    "Code de la commune",
    "Groupement",
    "Code du groupement",
    "Type du groupement",
    "Libellé du département",
    "Département",
    "Libellé de la région",
    "Région",
    "Nb sites Résidentiel",
    "Conso totale Résidentiel (MWh)",
    "Conso moyenne Résidentiel (MWh)",
    "Nb sites Professionnel",
    "Conso totale Professionnel (MWh)",
    "Conso moyenne Professionnel (MWh)",
    "Nb sites Agriculture",
    "Conso totale Agriculture (MWh)",
    "Nb sites Industrie",
    "Conso totale Industrie (MWh)",
    "Nb sites Tertiaire",
    "Conso totale Tertiaire (MWh)",
    "Nb sites Secteur non affecté",
    "Conso totale Secteur non affecté (MWh)",
    "Habitants",
    "Logements collectifs (%)",
    "Résidences principales (%)",
    "Superficie des logements < 30 m2",
    "Superficie des logements 30 à 45 m2",
    "Superficie des logements 45 à 60 m2",
    "Superficie des logements 60 à 80 m2",
    "Superficie des logements 80 à 100 m2",
    "Superficie des logements > 100 m2",
    "Résidences principales avant 1919",
    "Résidences principales de 1919 à 1945",
    "Résidences principales de 1946 à 1970",
    "Résidences principales de 1971 à 1990",
    "Résidences principales de 1991 à 2005",
    "Résidences principales de 2006 à 2010",
    "Résidences principales après 2011",
    "Chauffage électrique (%)",
    "Geo Shape",
    "Geo Point 2D",
]

PREPARED_SCHEMA = StructType(
    [
        StructField("year", IntegerType()),
        *[StructField(name, StringType()) for name in TEXT_FIELDS],
        *[StructField(name, DoubleType()) for name in MEASURES],
    ]
)

EXPORT_SCHEMA = StructType(
    [*PREPARED_SCHEMA, *[StructField(name, StringType()) for name in GEO_COLUMNS]]
)

REVISION_SCHEMA = StructType(
    [
        StructField("revision_id", LongType()),
        StructField("published_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("withdrawn", BooleanType()),
        *PREPARED_SCHEMA,
    ]
)

LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)

# Column prefix and report label of the six sectors. Their order is the sector ordinal, and the
# earlier sector wins every tie.
SECTORS = {
    "res": "Résidentiel",
    "pro": "Professionnel",
    "agri": "Agriculture",
    "ind": "Industrie",
    "ter": "Tertiaire",
    "other": "Autres",
}
SECTOR_LABELS = list(SECTORS.values())

# Sectors whose MWh per site is published; the others only have sites and a total.
SECTORS_WITH_PUBLISHED_AVERAGES = ["res", "pro"]

# Jobs that list the distinct years refuse a table with more than this, whose years cannot be real.
MAX_YEARS = 10_000


def is_complete() -> Column:
    """Tell whether ``dropna(subset=FIELDS)`` keeps the row, for jobs that need the others too."""
    # False is less than true, and NaN is greater than every number.
    return F.least(*[F.isnotnull(name) for name in FIELDS]) & ~F.isnan(
        F.greatest(*MEASURES)
    )
