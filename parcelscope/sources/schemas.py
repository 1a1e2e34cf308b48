"""Fixed schemas of the input tables.

The tax report is delivered with 29 columns that are bound by position:
whatever the file's header says, column ``i`` is ``TAX_REPORT_SCHEMA[i]``.
"""

from pyspark.sql import types as T

# The 29 columns of the yearly property tax report, in delivery order.
TAX_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("pid", T.StringType()),
        T.StructField("legal_type", T.StringType()),
        T.StructField("folio", T.StringType()),
        T.StructField("land_coordinate", T.LongType()),
        T.StructField("zoning_district", T.StringType()),
        T.StructField("zoning_classification", T.StringType()),
        T.StructField("lot", T.StringType()),
        T.StructField("plan", T.StringType()),
        T.StructField("block", T.StringType()),
        T.StructField("district_lot", T.StringType()),
        T.StructField("from_civic_number", T.IntegerType()),
        T.StructField("to_civic_number", T.IntegerType()),
        T.StructField("street_name", T.StringType()),
        T.StructField("property_postal_code", T.StringType()),
        T.StructField("narrative_legal_line1", T.StringType()),
        T.StructField("narrative_legal_line2", T.StringType()),
        T.StructField("narrative_legal_line3", T.StringType()),
        T.StructField("narrative_legal_line4", T.StringType()),
        T.StructField("narrative_legal_line5", T.StringType()),
        T.StructField("current_land_value", T.LongType()),
        T.StructField("current_improvement_value", T.LongType()),
        T.StructField("tax_assessment_year", T.IntegerType()),
        T.StructField("previous_land_value", T.LongType()),
        T.StructField("previous_improvement_value", T.LongType()),
        T.StructField("year_built", T.IntegerType()),
        T.StructField("big_improvement_year", T.IntegerType()),
        T.StructField("tax_levy", T.LongType()),
        T.StructField("neighbourhood_code", T.StringType()),
        T.StructField("report_year", T.IntegerType()),
    ]
)

TAX_REPORT_COLUMNS = TAX_REPORT_SCHEMA.fieldNames()

# Monthly price index after ingestion: the first two delivered columns.
CPI_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("total_cpi", T.DoubleType()),
    ]
)

ADDRESS_REGISTER_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("civic_number", T.IntegerType()),
        T.StructField("std_street", T.StringType()),
        T.StructField("geo_point_2d", T.StringType()),
        T.StructField("geo_local_area", T.StringType()),
    ]
)

GEOCODES_SCHEMA = T.StructType(
    [
        T.StructField("level", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("display_name", T.StringType()),
    ]
)

TRANSIT_STATIONS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

# The price index as delivered; dates are text, since notes stand among them.
CPI_DELIVERY_SCHEMA = T.StructType(
    [T.StructField("date", T.StringType())]
    + [T.StructField(name, T.DoubleType())
       for name in ("total_cpi", "cpi_trim", "cpi_median", "cpi_common", "core_cpi")]
)
