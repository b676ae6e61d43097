"""Row-at-a-time models of the request and patch rules, applied in arrival order.

They state the rules as plain loops over small inputs so that the Spark jobs, which judge
all requests at once, can be compared with them.
"""

from __future__ import annotations

import decimal
import json
import re

EMAIL = re.compile(r"^[^@\s]+@[^@\s]*\.[^@\s]*$")
PAYMENT = {"cash", "credit_card", "debit_card", "check", "wire_transfer", "net_terms"}
STATUS = {"pending", "confirmed", "shipped", "delivered", "cancelled", "returned"}
PRODUCT_LIMITS = {"brand": 100, "manufacturer": 100, "dosage": 100, "therapeutic_class": 100,
                  "active_ingredient": 255, "package_size": 50, "ndc_number": 20}


def parse(text):
    if text is None:
        return None
    try:
        value = json.loads(text, parse_float=decimal.Decimal)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def is_text(v):
    return isinstance(v, str)


def number(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, decimal.Decimal)):
        return decimal.Decimal(v)
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)\s*", v):
        return decimal.Decimal(v.strip())
    return None


def bad_text(v, low, high):
    return not (is_text(v) and low <= len(v) <= high)


def product_reasons(b, category_ids, codes):
    rs = set()
    if bad_text(b.get("code"), 1, 50):
        rs.add("code_invalid")
    if bad_text(b.get("name"), 1, 255):
        rs.add("name_invalid")
    if b.get("category_id") is None:
        rs.add("category_missing")
    elif not (isinstance(b["category_id"], int) and b["category_id"] in category_ids):
        rs.add("category_unknown")
    for f in ("unit_price", "suggested_retail_price", "cost_price"):
        if b.get(f) is not None and not (number(b[f]) is not None and number(b[f]) > 0):
            rs.add("price_invalid")
    for f, limit in PRODUCT_LIMITS.items():
        if is_text(b.get(f)) and len(b[f]) > limit:
            rs.add("text_too_long")
    code = b.get("code") if is_text(b.get("code")) else None
    if code is not None and code in codes:
        rs.add("code_taken")
    return rs, code


def register_products(requests, products, categories):
    codes = {p["code"] for p in products}
    category_ids = {c["id"] for c in categories}
    out = {}
    for r in sorted(requests, key=lambda r: r["request_id"]):
        if (r["entity"], r["action"]) != ("product", "create"):
            continue
        b = parse(r["body"])
        if b is None:
            out[r["request_id"]] = (False, ("body_invalid",))
            continue
        rs, code = product_reasons(b, category_ids, codes)
        if not rs:
            codes.add(code)
        out[r["request_id"]] = (not rs, tuple(sorted(rs)))
    return out


def register_users(requests, users):
    emails = {u["email"] for u in users}
    names = {u["username"] for u in users}
    out = {}
    for r in sorted(requests, key=lambda r: r["request_id"]):
        if (r["entity"], r["action"]) != ("user", "create"):
            continue
        b = parse(r["body"])
        if b is None:
            out[r["request_id"]] = (False, ("body_invalid",))
            continue
        rs = set()
        e, u = b.get("email"), b.get("username")
        if not (is_text(e) and EMAIL.match(e)):
            rs.add("email_invalid")
        if bad_text(u, 3, 50):
            rs.add("username_invalid")
        if bad_text(b.get("first_name"), 1, 100) or bad_text(b.get("last_name"), 1, 100):
            rs.add("name_invalid")
        if b.get("role") is not None and b["role"] not in ("admin", "analyst", "sales_rep"):
            rs.add("role_invalid")
        if is_text(e) and e in emails:
            rs.add("email_taken")
        if is_text(u) and u in names:
            rs.add("username_taken")
        if not rs:
            emails.add(e)
            names.add(u)
        out[r["request_id"]] = (not rs, tuple(sorted(rs)))
    return out


def register_categories(requests, categories):
    names = {c["name"] for c in categories}
    ids = {c["id"] for c in categories}
    next_id = max(ids) if ids else 0
    out = {}
    for r in sorted(requests, key=lambda r: r["request_id"]):
        if (r["entity"], r["action"]) != ("category", "create"):
            continue
        b = parse(r["body"])
        if b is None:
            out[r["request_id"]] = (False, ("body_invalid",))
            continue
        rs = set()
        n, p = b.get("name"), b.get("parent_id")
        if bad_text(n, 1, 100):
            rs.add("name_invalid")
        if p is not None and not (isinstance(p, int) and p in ids):
            rs.add("parent_unknown")
        if is_text(n) and n in names:
            rs.add("name_taken")
        if not rs:
            names.add(n)
            next_id += 1
            ids.add(next_id)
        out[r["request_id"]] = (not rs, tuple(sorted(rs)))
    return out


def apply_patches(sales, patches, roles):
    """Final sales (by id) and accepted patch count per sale, applying patches in patch_id order."""
    state = {s["id"]: dict(s) for s in sales}
    applied = {}
    for p in sorted(patches, key=lambda p: p["patch_id"]):
        s = state.get(p["sale_id"])
        if s is None or not s["is_active"]:
            continue
        if roles.get(p["patched_by"]) == "sales_rep" and s["sales_rep_id"] != p["patched_by"]:
            continue
        values, bad = {}, False
        for k in p["set_fields"]:
            v = p[k]
            if k in ("quantity", "unit_price") and (v is None or v <= 0):
                bad = True
            if k in ("discount_amount", "tax_amount"):
                v = decimal.Decimal("0.00") if v is None else v
                bad = bad or v < 0
            if k == "payment_method" and v not in PAYMENT:
                bad = True
            if k == "status" and v not in STATUS:
                bad = True
            values[k] = v
        if bad:
            continue
        new = dict(s, **values)
        if any(k in p["set_fields"] for k in ("quantity", "unit_price", "discount_amount", "tax_amount")):
            total = decimal.Decimal(new["quantity"]) * new["unit_price"]
            final = total - (new["discount_amount"] or 0) + (new["tax_amount"] or 0)
            if abs(total) >= 10**8 or abs(final) >= 10**8:
                continue
            new["total_price"], new["final_amount"] = total, final
        new["updated_at"] = p["patched_at"]
        state[p["sale_id"]] = new
        applied[p["sale_id"]] = applied.get(p["sale_id"], 0) + 1
    return state, applied


PHARMACY_REQUIRED = {"name": ("name_invalid", 255), "address_line1": ("address_invalid", 255),
                     "city": ("city_invalid", 100), "state": ("state_invalid", 50)}
PHARMACY_TYPES = ["independent", "chain", "hospital", "clinic", "online"]
CUSTOMER_TYPES = ["retail", "wholesale", "institutional"]


def pharmacy_reasons(b, creating=True):
    rs = set()
    for f, (code, limit) in PHARMACY_REQUIRED.items():
        if (creating or f in b) and bad_text(b.get(f), 1, limit):
            rs.add(code)
    e = b.get("email")
    if e is not None and not (is_text(e) and EMAIL.match(e)):
        rs.add("email_invalid")
    cl = b.get("credit_limit")
    if cl is not None and not (number(cl) is not None and number(cl) >= 0):
        rs.add("credit_limit_invalid")
    pt, ct = b.get("pharmacy_type"), b.get("customer_type")
    if (pt is not None and pt not in PHARMACY_TYPES) or (ct is not None and ct not in CUSTOMER_TYPES):
        rs.add("type_invalid")
    return rs


def user_reasons(b, creating=True, own_row=False):
    rs = set()
    if (creating or "email" in b) and not (is_text(b.get("email")) and EMAIL.match(b["email"])):
        rs.add("email_invalid")
    if (creating or "username" in b) and bad_text(b.get("username"), 3, 50):
        rs.add("username_invalid")
    if any((creating or f in b) and bad_text(b.get(f), 1, 100) for f in ("first_name", "last_name")):
        rs.add("name_invalid")
    if not own_row and b.get("role") is not None and b["role"] not in ("admin", "analyst", "sales_rep"):
        rs.add("role_invalid")
    return rs


def product_update_bad(b):
    bad = ("code" in b and bad_text(b["code"], 1, 50)) or ("name" in b and bad_text(b["name"], 1, 255))
    bad = bad or ("category_id" in b and not isinstance(b["category_id"], int))
    for f in ("unit_price", "suggested_retail_price", "cost_price"):
        if b.get(f) is not None and not (number(b[f]) is not None and number(b[f]) > 0):
            bad = True
    return bad or any(is_text(b.get(f)) and len(b[f]) > limit for f, limit in PRODUCT_LIMITS.items())


def replay(requests, tables):
    """Every request judged against the tables as the earlier accepted requests left them."""
    rows = {e: {r["id"]: r["is_active"] for r in tables[t]}
            for e, t in (("category", "product_categories"), ("product", "products"), ("pharmacy", "pharmacies"),
                         ("user", "users"), ("sale", "sale_records"))}
    next_id = {e: max(rows[e], default=0) for e in rows}
    codes = {e: {} for e in ("product", "pharmacy")}
    for e, t in (("product", "products"), ("pharmacy", "pharmacies")):
        for r in tables[t]:
            if r["code"] is not None:
                codes[e].setdefault(r["code"], set()).add(r["id"])
    cat_names = {r["name"] for r in tables["product_categories"]}
    emails, usernames = {}, {}
    for r in tables["users"]:
        emails.setdefault(r["email"], set()).add(r["id"])
        usernames.setdefault(r["username"], set()).add(r["id"])

    def give(values, value, row):
        """The row holds this value from now on, and no other."""
        for holders in values.values():
            holders.discard(row)
        if is_text(value):
            values.setdefault(value, set()).add(row)

    out = {}
    for r in sorted(requests, key=lambda r: r["request_id"]):
        e, act, target = r["entity"], r["action"], r["target_id"]
        b = parse(r["body"])
        rs = set()
        if act == "create":
            if b is None:
                rs = {"body_invalid"}
            elif e == "category":
                n, p = b.get("name"), b.get("parent_id")
                if bad_text(n, 1, 100):
                    rs.add("name_invalid")
                if p is not None and not (isinstance(p, int) and p in rows["category"]):
                    rs.add("parent_unknown")
                if is_text(n) and n in cat_names:
                    rs.add("name_taken")
            elif e == "product":
                held = {c for c, h in codes["product"].items() if h}
                rs, _ = product_reasons(b, set(rows["category"]), held)
            elif e == "pharmacy":
                rs = pharmacy_reasons(b)
                c = b.get("code")
                if is_text(c) and codes["pharmacy"].get(c):
                    rs.add("code_taken")
            elif e == "user":
                rs = user_reasons(b)
                if is_text(b.get("email")) and emails.get(b["email"]):
                    rs.add("email_taken")
                if is_text(b.get("username")) and usernames.get(b["username"]):
                    rs.add("username_taken")
            if not rs:
                next_id[e] += 1
                rows[e][next_id[e]] = True
                if e == "category":
                    cat_names.add(b["name"])
                if e in codes and is_text(b.get("code")):
                    codes[e].setdefault(b["code"], set()).add(next_id[e])
                if e == "user":
                    give(emails, b["email"], next_id[e])
                    give(usernames, b["username"], next_id[e])
        elif act == "update":
            own = e == "user" and r["requested_by"] == target
            if e not in ("product", "pharmacy", "user"):
                rs = {"unsupported"}
            elif target not in rows[e]:
                rs = {"target_unknown"}
            else:
                if e in ("product", "pharmacy") and not rows[e][target]:
                    rs.add("target_inactive")
                if b is None:
                    rs.add("body_invalid")
                else:
                    bad = {"product": lambda: product_update_bad(b), "pharmacy": lambda: bool(pharmacy_reasons(b, False)),
                           "user": lambda: bool(user_reasons(b, False, own))}[e]()
                    if bad:
                        rs.add("value_invalid")
                    c = b.get("code") if e in codes and is_text(b.get("code")) else None
                    if c is not None and any(h != target for h in codes[e].get(c, set())):
                        rs.add("code_conflict")
            if not rs:
                if e in codes and "code" in b:
                    give(codes[e], b["code"], target)
                if e == "user":
                    if is_text(b.get("email")):
                        give(emails, b["email"], target)
                    if is_text(b.get("username")):
                        give(usernames, b["username"], target)
                if b.get("is_active") is False:
                    rows[e][target] = False
        elif act == "delete":
            if e == "category":
                rs = {"unsupported"}
            elif target not in rows[e]:
                rs = {"target_unknown"}
            elif e == "user" and r["requested_by"] == target:
                rs = {"self"}
            elif e != "user" and not rows[e][target]:
                rs = {"already_inactive"}
            if not rs:
                rows[e][target] = False
        out[r["request_id"]] = (not rs, tuple(sorted(rs)))
    return out
