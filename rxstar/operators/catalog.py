"""Catalogue, customer and staff lookups: search, type-ahead, labels and listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxstar.functions.columns import contains_literal_any, ilike_any, ilike_pattern, norm_text
from rxstar.functions.frames import first_k_positions, with_positions

def name_order() -> list[Column]:
    """Name ascending in binary order, ties by ascending id."""
    return [F.asc("name"), F.asc("id")]


def full_description(name: Column, dosage: Column, package_size: Column) -> Column:
    """`name (dosage) - package_size`, leaving out a null or empty dosage or package size."""
    return F.concat(
        name,
        F.when(F.coalesce(dosage, F.lit("")) != "", F.concat(F.lit(" ("), dosage, F.lit(")"))).otherwise(F.lit("")),
        F.when(F.coalesce(package_size, F.lit("")) != "", F.concat(F.lit(" - "), package_size)).otherwise(F.lit("")),
    )


def location_label(city: Column, state: Column) -> Column:
    return F.concat(city, F.lit(", "), state)


def search_products(products: DataFrame, search: str | None = None, category_id: int | None = None,
                    available: bool | None = True) -> DataFrame:
    """Active products matching ILIKE '%search%' on name, code, brand or ingredient, by name."""
    rows = products.filter(F.col("is_active"))
    if available is not None:
        rows = rows.filter(F.col("is_available") == F.lit(available))
    if category_id is not None:
        rows = rows.filter(F.col("category_id") == F.lit(category_id))
    if search is not None:
        rows = rows.filter(ilike_any(["name", "code", "brand", "active_ingredient"], search))
    return with_positions(rows.select("id", "code", "name", "category_id"), name_order(), dtype="int").select(
        "position", "id", "code", "name", "category_id"
    )


def search_pharmacies(pharmacies: DataFrame, search: str | None = None, pharmacy_type: str | None = None,
                      customer_type: str | None = None, state: str | None = None) -> DataFrame:
    """Active pharmacies matching on name, code, city or chain, with type and state filters."""
    rows = pharmacies.filter(F.col("is_active"))
    if search is not None:
        rows = rows.filter(ilike_any(["name", "code", "city", "chain_name"], search))
    if pharmacy_type is not None:
        rows = rows.filter(F.lower(F.col("pharmacy_type")) == pharmacy_type.lower())
    if customer_type is not None:
        rows = rows.filter(F.lower(F.col("customer_type")) == customer_type.lower())
    if state is not None:
        rows = rows.filter(F.coalesce(F.col("state").ilike(ilike_pattern(state)), F.lit(False)))
    return with_positions(rows.select("id", "name", "city", "state"), name_order(), dtype="int").select(
        "position", "id", "name", "city", "state"
    )


def _check_suggest(query: str, k: int) -> None:
    if query is None or len(query) < 2:
        raise ValueError("query must have at least 2 characters")
    if not 1 <= k <= 50:
        raise ValueError("k must be between 1 and 50")


def suggest_products(products: DataFrame, query: str, k: int = 10) -> DataFrame:
    """Type-ahead: the first k active, available products matching on name, code or brand."""
    _check_suggest(query, k)
    rows = products.filter(F.col("is_active") & F.col("is_available")).filter(
        ilike_any(["name", "code", "brand"], query)
    )
    rows = rows.select(
        "id", "code", "name", "brand",
        full_description(F.col("name"), F.col("dosage"), F.col("package_size")).alias("full_description"),
        "unit_price",
    )
    return first_k_positions(rows, name_order(), k).select(
        "position", "id", "code", "name", "brand", "full_description", "unit_price"
    )


def suggest_pharmacies(pharmacies: DataFrame, query: str, k: int = 10) -> DataFrame:
    """Type-ahead: the first k active pharmacies matching on name, code or city."""
    _check_suggest(query, k)
    rows = pharmacies.filter(F.col("is_active")).filter(ilike_any(["name", "code", "city"], query))
    rows = rows.select(
        "id", "code", "name", location_label(F.col("city"), F.col("state")).alias("location"),
        norm_text("pharmacy_type").alias("pharmacy_type"), norm_text("customer_type").alias("customer_type"),
    )
    return first_k_positions(rows, name_order(), k).select(
        "position", "id", "code", "name", "location", "pharmacy_type", "customer_type"
    )


def list_categories(categories: DataFrame, skip: int = 0, limit: int = 100) -> DataFrame:
    """One page of active categories by name (binary order), positions over the whole order."""
    if not 1 <= limit <= 1000:
        raise ValueError("limit must be between 1 and 1000")
    if skip < 0:
        raise ValueError("skip must not be negative")
    rows = categories.filter(F.col("is_active")).select("id", "name", "parent_id")
    numbered = with_positions(rows, name_order(), dtype="int")
    return numbered.filter((F.col("position") > skip) & (F.col("position") <= skip + limit)).select(
        "position", "id", "name", "parent_id"
    )


def enrich_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product with its category name and printable full description."""
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    return products.join(cats, "category_id", "left").select(
        "id", "category_name", full_description(F.col("name"), F.col("dosage"), F.col("package_size")).alias("full_description")
    )


def pharmacy_labels(pharmacies: DataFrame) -> DataFrame:
    """Short location (city, state) and full postal address of every pharmacy."""
    def present(c: str) -> Column:
        return F.when(F.col(c) != "", F.col(c))

    return pharmacies.select(
        "id",
        location_label(F.col("city"), F.col("state")).alias("location"),
        F.concat_ws(", ", "address_line1", present("address_line2"), "city", "state", present("zip_code")).alias("full_address"),
    )


def filter_users(users: DataFrame, role: str | None = None, is_active: bool | None = None) -> DataFrame:
    """Staff accounts by role (case-insensitive) and active flag; inactive included by default."""
    rows = users
    if role is not None:
        rows = rows.filter(F.lower(F.col("role")) == role.lower())
    if is_active is not None:
        rows = rows.filter(F.col("is_active") == F.lit(is_active))
    return rows.select("id", "username", "email", F.lower(F.col("role")).alias("role"), "is_active")


def user_handles(users: DataFrame) -> DataFrame:
    """Each user under both sign-in handles: (handle, by_email, user_id, is_active)."""
    by_email = users.select(F.col("email").alias("handle"), F.lit(True).alias("by_email"), F.col("id").alias("user_id"), "is_active")
    by_name = users.select(F.col("username").alias("handle"), F.lit(False).alias("by_email"), F.col("id").alias("user_id"), "is_active")
    return by_email.unionByName(by_name)


def handle_kind(handle: Column) -> Column:
    """A handle containing @ names an email; any other names a username."""
    return handle.contains("@")


def lookup_users_by_handle(logins: DataFrame, users: DataFrame) -> DataFrame:
    """Every distinct handle of the sign-in log resolved to its account, matched exactly."""
    handles = logins.select("handle").distinct().withColumn("by_email", handle_kind(F.col("handle")))
    return handles.join(user_handles(users), ["handle", "by_email"], "left").select("handle", "user_id", "is_active")


def text_search_products(products: DataFrame, term: str | None) -> DataFrame:
    """Products whose name, description or manufacturer contain `term` literally, ignoring case."""
    rows = products if not term else products.filter(contains_literal_any(["name", "description", "manufacturer"], term))
    return rows.select("id", "code", "name")


def text_search_pharmacies(pharmacies: DataFrame, term: str | None) -> DataFrame:
    """Pharmacies whose name, first address line or city contain `term` literally, ignoring case."""
    rows = pharmacies if not term else pharmacies.filter(contains_literal_any(["name", "address_line1", "city"], term))
    return rows.select("id", "name", "city")


# How each entity is looked up by id: its table, the label of a row, and whether a row must be active.
LOOKUPS = {
    "sale": ("sale_records", "order_number", True),
    "product": ("products", "name", True),
    "pharmacy": ("pharmacies", "name", True),
    "user": ("users", "username", False),
    "report": ("report_generations", "report_name", False),
}


def rows_by_id(keys: DataFrame, entity: str, table: DataFrame, viewer_id: int | None = None, viewer_role: str = "admin") -> DataFrame:
    """The full stored rows of one entity that `keys` (entity, id) names and the viewer may see.

    A sales rep sees only own sales, and only an admin sees reports of others. The semi-join
    filters a large table in place.
    """
    if LOOKUPS[entity][2]:
        table = table.filter("is_active")
    if entity == "sale" and viewer_role == "sales_rep":
        table = table.filter(F.col("sales_rep_id") == F.lit(viewer_id))
    if entity == "report" and viewer_role != "admin":
        table = table.filter(F.col("generated_by_user_id") == F.lit(viewer_id))
    return table.join(keys.filter(F.col("entity") == entity).select("id").distinct(), "id", "left_semi").select(table.columns)


def lookup_by_id(keys: DataFrame, hits: dict[str, DataFrame]) -> DataFrame:
    """Each distinct (entity, id) of `keys` with whether it was found and the row's label."""
    labels = None
    for entity, rows in hits.items():
        own = rows.select(F.lit(entity).alias("entity"), "id", F.col(LOOKUPS[entity][1]).alias("label"))
        labels = own if labels is None else labels.unionByName(own)
    labels = labels.groupBy("entity", "id").agg(F.max("label").alias("label"), F.lit(True).alias("_hit"))
    wanted = keys.filter(F.col("entity").isin(*LOOKUPS) & F.col("id").isNotNull()).select("entity", "id").distinct()
    return wanted.join(labels, ["entity", "id"], "left").select("entity", "id", F.col("_hit").isNotNull().alias("found"), "label")
