"""Record layouts of the shop's topics and the catalog attribute list."""

from __future__ import annotations

from pyspark.sql import types as T

# The 74 catalog attributes, in the order of the wide catalog table.
CATALOG_ATTRIBUTES: tuple[str, ...] = (
    "Actor", "Artist", "AspectRatio", "AudienceRating", "Author", "Binding", "Brand", "CEROAgeRating",
    "CatalogNumberList", "ClothingSize", "Color", "Creator", "Department", "Director", "EAN", "EANList",
    "EISBN", "ESRBAgeRating", "Edition", "EpisodeSequence", "Feature", "Format", "Genre", "HardwarePlatform",
    "HazardousMaterialType", "ISBN", "IsAdultProduct", "IsAutographed", "IsEligibleForTradeIn",
    "IsMemorabilia", "IssuesPerYear", "ItemDimensions", "ItemPartNumber", "Label", "Languages",
    "LegalDisclaimer", "MPN", "MagazineType", "Manufacturer", "ManufacturerMaximumAge",
    "ManufacturerMinimumAge", "ManufacturerPartsWarrantyDescription", "MediaType", "Model",
    "NumberOfDiscs", "NumberOfIssues", "NumberOfItems", "NumberOfPages", "OperatingSystem",
    "PackageDimensions", "PackageQuantity", "PartNumber", "PictureFormat", "Platform", "ProductGroup",
    "ProductTypeName", "ProductTypeSubcategory", "PublicationDate", "Publisher", "RegionCode",
    "ReleaseDate", "RunningTime", "SKU", "SeikodoProductCode", "Size", "Studio", "SubscriptionLength",
    "Title", "TrackSequence", "UPC", "UPCList", "Warranty", "ListPrice", "TradeInValue",
)

# Attributes whose text is cut to start at the first '$' when the catalog is built.
PRICE_ATTRIBUTES: tuple[str, ...] = ("ListPrice", "TradeInValue")

# Fields the catalog topic carries besides item_id.
CATALOG_TOPIC_FIELDS: tuple[str, ...] = (
    "Title", "Actor", "Genre", "Studio", "Format", "AudienceRating", "ReleaseDate", "ListPrice", "TradeInValue",
)

CATALOG_TOPIC = "movies_catalog_enriched"
CATALOG_HEADER_PREFIX = "ITEM"

# Avro record layout of each event topic, fields in wire order: (name, avro type).
EVENT_LAYOUTS: dict[str, tuple[tuple[str, str], ...]] = {
    "user_registration": (
        ("timestamp", "string"), ("event_name", "string"), ("user_id", "long"), ("age", "int"),
        ("masked_email", "string"), ("preferred_language", "string"),
    ),
    "sign_in": (("timestamp", "string"), ("event_name", "string"), ("user_id", "long")),
    "sign_out": (("timestamp", "string"), ("event_name", "string"), ("user_id", "long")),
    "item_view": (("timestamp", "string"), ("event_name", "string"), ("user_id", "long"), ("item_id", "string")),
    "add_to_cart": (
        ("timestamp", "string"), ("event_name", "string"), ("item_id", "string"), ("user_id", "long"),
        ("cart_id", "string"),
    ),
    "check_out": (
        ("timestamp", "string"), ("event_name", "string"), ("user_id", "long"), ("cart_id", "string"),
        ("payment_method", "string"),
    ),
}

# Schema registry ids the producers frame each topic with.
EVENT_SCHEMA_IDS: dict[str, int] = {
    "user_registration": 1, "sign_in": 2, "sign_out": 3, "item_view": 4, "add_to_cart": 5, "check_out": 6,
}

# Typed event table stored for each topic, and the warehouse table it lands in.
EVENT_TABLES: dict[str, str] = {
    "user_registration": "registrations", "sign_in": "sign_ins", "sign_out": "sign_outs",
    "item_view": "item_views", "add_to_cart": "cart_adds", "check_out": "checkouts",
}
LANDING_TABLES: dict[str, str] = {
    "user_registration": "USER_REGISTRATION", "sign_in": "SIGN_IN", "sign_out": "SIGN_OUT",
    "item_view": "ITEM_VIEW", "add_to_cart": "ADD_TO_CART", "check_out": "CHECK_OUT",
}

_AVRO_TO_SPARK = {"string": T.StringType(), "long": T.LongType(), "int": T.IntegerType()}


def landed_schema(topic: str) -> T.StructType:
    """Schema of a landed event row: the record fields, event time as a timestamp."""
    fields = []
    for name, avro_type in EVENT_LAYOUTS[topic]:
        dtype = T.TimestampType() if name == "timestamp" else _AVRO_TO_SPARK[avro_type]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


def all_event_fields() -> list[tuple[str, str]]:
    """Union of the six layouts' fields, in first-seen order (for multi-topic landing)."""
    seen: dict[str, str] = {}
    for layout in EVENT_LAYOUTS.values():
        for name, avro_type in layout:
            seen.setdefault(name, avro_type)
    return list(seen.items())
