"""Fixed vocabularies, region rules and default thresholds of the listings engine.

Every job reads its thresholds from keyword arguments whose defaults come from here,
so a caller can change a cut-off without editing the job.
"""

from __future__ import annotations

import datetime as _dt

# Default report time: the clock value the published report was built for.
DEFAULT_AS_OF = _dt.datetime(2020, 9, 7, 12, 0, 0)
DEFAULT_DAY = _dt.date(2020, 9, 7)
# First day on which listings were collected.
COLLECTION_START = _dt.date(2020, 4, 6)

# Inventory flow of a status: a new listing enters the market, these five leave it.
ENTRY_STATUSES = ["For Sale"]
EXIT_STATUSES = ["Sold", "Defunct", "Withdrawn", "Cancelled", "Expired"]

# The "homes" the price analyses look at.
HOME_TYPES = ["Single Family", "Condominium"]

# Location bins, most central first.
LOC_BINS = [
    "Halifax Peninsula", "Halifax, Off Peninsula", "Dartmouth", "HRM, Other", "Rest of Province",
]
REST_OF_PROVINCE = "Rest of Province"

# Peninsula postal prefixes and the neighbourhood each one names.
PENINSULA_NAMES = {
    "B3H": "South End",
    "B3J": "Downtown",
    "B3K": "North End",
    "B3L": "West End",
}

# Postal prefixes of the wider municipality ("HRM, Other"): B2V-B2Z, B3A-B3Z, B4A-B4G.
HRM_PREFIXES = (
    [f"B2{c}" for c in "VWXYZ"]
    + [f"B3{c}" for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
    + [f"B4{c}" for c in "ABCDEFG"]
)

# Numeric province codes of the national postal list and their abbreviations.
PROVINCE_CODES = {
    10: "NL", 11: "PE", 12: "NS", 13: "NB", 24: "PQ", 35: "ON", 46: "MB",
    47: "SK", 48: "AB", 59: "BC", 60: "YK", 61: "NU", 62: "NW",
}
HOME_PROVINCE = "NS"
HOME_PROVINCE_CODE = 12

# Style groups of the hedonic model.
APARTMENT_STYLES = ["Condo Apartment"]
SHARED_WALL_STYLES = ["Townhouse", "Condo Townhouse", "Semi-Detached"]

# Sentiment columns of the description model, in design order.
SENTIMENT_COLUMNS = ["positive", "negative", "filler", "joy", "sadness", "anger"]
FILLER = "filler"

# Hour bins of the headline label: (first hour, last hour, wording).
DAYPART_BINS = [
    (0, 6, "very early in the morning"),
    (7, 12, "in the morning"),
    (13, 16, "in the afternoon"),
    (17, 21, "in the evening"),
    (22, 23, "late in the evening"),
]

# Price-surface grid: 201 x 201 cells, 0.002 degrees apart, from this corner.
SURFACE_LAT0 = 44.45
SURFACE_LON0 = -63.80
SURFACE_LAT1 = 44.85
SURFACE_LON1 = -63.40
SURFACE_STEP = 0.002
SURFACE_CELLS = 201
SURFACE_SPAN = 0.1
SURFACE_MIN_Z = 100.0
SURFACE_MAX_Z = 750.0
SURFACE_MAX_RATE = 1000.0

# Scraper batch files are named listings_<digits>.csv.
BATCH_FILE_PATTERN = r"^listings_[0-9]+\.csv$"

# Scale of the median absolute deviation that makes it estimate a normal deviation.
MAD_SCALE = 1.4826

EARTH_RADIUS_KM = 6371.0

# Labels of the labelled fields of a raw record, and the column each one fills.
# A field belongs to the label that occurs leftmost in it; the last field of a label wins.
MONEY_LABELS = {"Price": "price", "Assessment": "assessment", "Condo Fee": "condo_fee"}
DATE_LABELS = {"List Date": "list_date"}
NUMBER_LABELS = {
    "Sq. Footage": "sqft_mla",
    "Total Fin Sq. Footage": "sqft_tla",
    "Prov. Parcel Size": "parcel_size",
    "Bedrooms:": "bedrooms",
    "Bathrooms:": "bathrooms",
    "Building Age:": "building_age",
}
TEXT_LABELS = {
    "Sewer:": "sewer",
    "Water:": "water",
    "Lising Size:": "listing_size",
    "Listing Size:": "listing_size",
    "Heating:": "heating",
    "Land Features:": "land_features",
    "Status:": "status",
    "MLS® #": "mls_no",
    "PID": "pid",
    "Lot Size": "lot_size",
    "Listed By": "agent",
    "Garage Type:": "garage_type",
    "Fuel Type:": "fuel_type",
    "Type": "type",
    "Building Style": "building_style",
    "Style": "style",
    "Foundation:": "foundation",
    "Basement:": "basement",
    "Driveway/Pkg:": "driveway",
    "Utilities:": "utilities",
    "Features:": "features",
    "Roof:": "roof",
    "Flooring:": "flooring",
    "Garage:": "garage",
    "Waterfront:": "waterfront",
    "Rental Equipment:": "rental_equipment",
    "Exterior:": "exterior",
    "Elementary School:": "school_elem",
    "Jr High School:": "school_jrhigh",
    "High School:": "school_high",
    "Compliments of:": "compliments_of",
}
# Field values that mean "no value".
MISSING_VALUES = ["", "N/A", "None"]
