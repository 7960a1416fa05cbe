"""Column layouts and declared schemas shared by every job."""

from __future__ import annotations

# The eleven columns of a snapshot row, in stored order.  Prices arrive in a
# feed as B7, E10, E5, SDV and are stored as B7, E5, SDV, E10.
SNAPSHOT_COLUMNS = [
    "site_id", "brand", "address", "postcode", "latitude", "longitude",
    "B7", "E5", "SDV", "E10", "Dateofoccurance",
]

# Fuel grades, in stored order: diesel, premium diesel, super unleaded, unleaded.
GRADES = ["B7", "E5", "SDV", "E10"]

# Grades in the order a feed document lists them.
FEED_GRADES = ["B7", "E10", "E5", "SDV"]

DATE_COLUMN = "Dateofoccurance"

# Postcode dimension and reject table (same shape).
DIMENSION_COLUMNS = ["Postcode", "City", "country", "region", "dateofevent"]

# Rows of a snapshot table as stored: the feed code plus the eleven columns.
FEED_SNAPSHOT_COLUMNS = ["feed"] + SNAPSHOT_COLUMNS

SNAPSHOT_DDL = (
    "site_id string, brand string, address string, postcode string, "
    "latitude double, longitude double, B7 double, E5 double, SDV double, "
    "E10 double, Dateofoccurance date"
)

DIMENSION_DDL = (
    "Postcode string, City string, country string, region string, dateofevent date"
)

# A feed document read under a fixed schema.  Every numeric leaf is declared
# as a string so that a number, a quoted number or junk never fails the
# document; functions.numbers.json_number turns the leaf into a double.  LPG is
# read too, though the eleven columns leave it out.
STATION_DDL = (
    "struct<site_id:string,brand:string,address:string,postcode:string,"
    "location:struct<latitude:string,longitude:string>,"
    "prices:struct<B7:string,E10:string,E5:string,SDV:string,LPG:string>>"
)
FEED_DOCUMENT_DDL = (
    f"struct<last_updated:string,stations:array<{STATION_DDL}>,_corrupt_record:string>"
)

# The part of a postcode lookup response that is read.
LOOKUP_RESPONSE_DDL = (
    "struct<result:struct<postcode:string,admin_district:string,region:string,country:string>>"
)
