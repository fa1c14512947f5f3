"""Column orders of the published tables."""

LISTING_COLUMNS = [
    "propertyCode", "source_file", "fetched_at", "thumbnail", "externalReference", "numPhotos",
    "floor", "price", "propertyType", "operation", "size", "exterior", "rooms", "bathrooms",
    "address", "province", "municipality", "district", "country", "neighborhood", "latitude",
    "longitude", "showAddress", "url", "distance", "hasVideo", "status", "newDevelopment",
    "hasLift", "priceByArea", "detailedType", "suggestedTexts", "hasPlan", "has3DTour", "has360",
    "hasStaging", "topNewDevelopment", "parkingSpace",
]

FORMATTED_LISTING_COLUMNS = LISTING_COLUMNS + ["district_n", "neighborhood_n"]

LISTINGS_UNEMPLOYMENT_COLUMNS = (
    ["district_id", "neighborhood_id", "district_n", "neighborhood_n"]
    + LISTING_COLUMNS
    + ["district_n_reconciled", "neighborhood_n_reconciled", "annual_unemployment"]
)

FORMATTED_INCOME_COLUMNS = [
    "district", "year", "neighborhood", "tract", "average_family_income", "population",
    "district_n", "neighborhood_n",
]

INCOME_EXTENDED_COLUMNS = [
    "district_n", "neighborhood_n", "district", "year", "neighborhood", "tract",
    "average_family_income", "population", "district_n_reconciled", "neighborhood_n_reconciled",
    "district_id", "neighborhood_id",
]

FORMATTED_UNEMPLOYMENT_COLUMNS = [
    "district", "neighborhood", "tract", "year", "month", "count", "demand_type", "sex",
    "district_n", "neighborhood_n",
]

UNEMPLOYMENT_RECONCILED_COLUMNS = FORMATTED_UNEMPLOYMENT_COLUMNS + [
    "district_n_reconciled", "neighborhood_n_reconciled", "district_id", "neighborhood_id",
]

TOTALS_COLUMNS = [
    "district_id", "neighborhood_id", "district_n", "neighborhood_n", "district_n_reconciled",
    "neighborhood_n_reconciled", "annual_unemployment",
]

LOOKUP_COLUMNS = [
    "district", "neighborhood", "district_n_reconciled", "district_n", "district_id",
    "neighborhood_n_reconciled", "neighborhood_n", "neighborhood_id",
]
