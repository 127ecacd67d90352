"""Constants for listing field values and the columns of the clean table."""

from flatworth.ml.preprocessing import FeatureSpec

# Values as they appear on the listing site; string comparisons are always exact.
NEW_BUILDING = "Yeni tikili"
OLD_BUILDING = "Köhnə tikili"
OTHER_PROPERTIES = {
    "house": "Həyət evi",
    "land": "Torpaq",
    "shop": "Obyekt",
    "office": "Ofis",
}
YES = "var"
AGENT = "vasitəçi (agent)"
OTHER_DISTRICT = "Digər"
CURRENCY = "AZN"

# Model features, in table column order.
MEASURES = ("area_m2", "rooms", "floor", "total_floors", "lat", "lng")
FLAGS = (
    "is_new_building",
    "has_repair",
    "has_bill_of_sale",
    "has_mortgage_option",
    "is_agency",
    "is_vip",
    "is_featured",
)
FEATURES = (*MEASURES, "district", *FLAGS, "views")
NUMERIC_FEATURES = (*MEASURES, *FLAGS, "views")

APARTMENT_PRICE = FeatureSpec(
    key="row_id", label="price", numeric=NUMERIC_FEATURES, category="district"
)
