"""A brute-force model of the store: requests applied one at a time in Python.

It is written straight from the rules, with plain loops and dictionaries,
and is only fit for the small test tables. The Spark jobs must give the
same outcomes and tables.
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from shelflife.functions.text import fold_text

CENT = Decimal("0.01")
STATUSES = ["pending", "processing", "out_for_delivery", "delivered", "cancelled"]
PATH = ["pending", "processing", "out_for_delivery", "delivered"]
FORM_WS = " \t\n\r\x00\x0b"


def load(path, names):
    return {n: pq.read_table(f"{path}/{n}.parquet").to_pylist() for n in names}


def first_copies(requests, kinds):
    best = {}
    for r in requests:
        kind = (r["kind"] or "").strip(" ").lower()
        key = r["request_id"]
        if key not in best or (r["received_at"], kind) < (best[key]["received_at"], best[key]["kind"]):
            best[key] = dict(r, kind=kind)
    return sorted((r for r in best.values() if r["kind"] in kinds), key=lambda r: (r["ts"], r["request_id"]))


def secs(a, b):
    return int((b - a).total_seconds())


def listed_discount(listed, expires, at):
    if listed is None:
        return None
    life = secs(listed, expires)
    if life == 0:
        return None
    if life < 0:
        return 90
    return max(0, min(90, (180 * secs(listed, at) + life) // (2 * life)))


def display_discount(listed, expires, at):
    if listed is None or secs(listed, expires) <= 0:
        return 90
    life = secs(listed, expires)
    return max(0, min(90, (180 * secs(listed, at) + life) // (2 * life)))


def price_after(base, pct):
    if pct is None:
        return None
    return (base * (100 - pct) * CENT).quantize(CENT, ROUND_HALF_UP)


def blank(v, chars=FORM_WS):
    return v is None or v.strip(chars) == ""


class Store:
    def __init__(self, path):
        self.t = load(path, ["accounts", "categories", "products", "cart_locks", "shop_orders",
                             "order_lines", "payments", "rush_alerts", "order_tracking", "shop_requests"])
        self.accounts = {a["id"]: dict(a) for a in self.t["accounts"]}
        self.categories = {c["id"]: c for c in self.t["categories"]}
        self.products = {p["id"]: dict(p) for p in self.t["products"]}
        self.cart = {c["id"]: dict(c) for c in self.t["cart_locks"]}
        self.orders = {o["id"]: dict(o) for o in self.t["shop_orders"]}
        self.lines = [dict(line) for line in self.t["order_lines"]]
        self.payments = {p["id"]: dict(p) for p in self.t["payments"]}
        self.alerts = {a["id"]: dict(a) for a in self.t["rush_alerts"]}
        self.tracking = [dict(x) for x in self.t["order_tracking"]]
        self.next_cart = max(self.cart, default=0)
        self.next_order = max(self.orders, default=0)
        self.next_line = max((x["id"] for x in self.lines), default=0)
        self.next_payment = max(self.payments, default=0)
        self.next_tracking = max((x["id"] for x in self.tracking), default=0)
        self.next_alert = max(self.alerts, default=0)

    def role(self, actor):
        a = self.accounts.get(actor)
        return a["role"] if a else None

    def live(self, pid, at):
        p = self.products.get(pid)
        return (p is not None and p["is_active"] and p["expires_at"] > at and p["stock"] > 0
                and p["category_id"] in self.categories and p["seller_id"] in self.accounts)

    def line_of(self, customer, pid):
        found = [c for c in self.cart.values() if c["customer_id"] == customer and c["product_id"] == pid]
        return min(found, key=lambda c: c["id"]) if found else None

    # Cart -------------------------------------------------------------------
    def lock(self, r, minutes=15):
        if self.role(r["actor_id"]) != "customer":
            return False, "not_customer", None
        line = self.line_of(r["actor_id"], r["product_id"])
        if line is not None and line["lock_expires_at"] > r["ts"]:
            return False, "already_locked", None
        if not self.live(r["product_id"], r["ts"]):
            return False, "not_available", None
        p = self.products[r["product_id"]]
        price = price_after(p["base_price"], listed_discount(p["listed_at"], p["expires_at"], r["ts"]))
        price = price if price is not None else Decimal("0.00")
        until = r["ts"] + dt.timedelta(minutes=minutes)
        if line is None:
            self.next_cart += 1
            line = {"id": self.next_cart, "customer_id": r["actor_id"], "product_id": r["product_id"],
                    "created_at": r["ts"]}
            self.cart[line["id"]] = line
        line.update(quantity=1, locked_price=price, lock_expires_at=until)
        return True, "locked", line["id"]

    def set_quantity(self, r):
        q = max(1, r["quantity"] if r["quantity"] is not None else 0)
        line = self.cart.get(r["cart_id"])
        ok = (self.role(r["actor_id"]) == "customer" and line is not None
              and line["customer_id"] == r["actor_id"] and line["lock_expires_at"] > r["ts"]
              and line["product_id"] in self.products and q <= self.products[line["product_id"]]["stock"])
        if ok:
            line["quantity"] = q
        return ok, q

    def remove_item(self, r):
        line = self.cart.get(r["cart_id"])
        if line is not None and line["customer_id"] == r["actor_id"]:
            del self.cart[r["cart_id"]]
            return True
        return False

    def live_lines(self, actor, at, need_category=True):
        out = []
        for c in self.cart.values():
            if c["customer_id"] != actor or not c["lock_expires_at"] > at:
                continue
            p = self.products.get(c["product_id"])
            if p is None or (need_category and p["category_id"] not in self.categories):
                continue
            out.append(c)
        return out

    def validate(self, r):
        lines = self.live_lines(r["actor_id"], r["ts"])
        d = r["delivery"] or {}
        missing = [f for f in ["name", "phone", "address", "city"] if blank(d.get(f))]
        total = sum((c["locked_price"] * c["quantity"] for c in self.cart.values()
                     if c["customer_id"] == r["actor_id"] and c["lock_expires_at"] > r["ts"]), Decimal("0.00"))
        if not lines:
            return "empty_cart", missing, total
        if missing:
            return "missing_fields", missing, total
        if not total > 0:
            return "zero_total", missing, total
        return None, missing, total

    def checkout(self, r):
        reason, _, total = self.validate(r)
        if reason:
            return False, reason, None, None
        demand = sorted(self.live_lines(r["actor_id"], r["ts"], need_category=False),
                        key=lambda c: c["product_id"])
        for c in demand:
            if c["quantity"] > self.products[c["product_id"]]["stock"]:
                return False, "insufficient_stock", None, c["product_id"]
        self.next_order += 1
        oid = self.next_order
        d = r["delivery"]
        self.orders[oid] = {"id": oid, "customer_id": r["actor_id"], "total_amount": total, "status": "pending",
                            "delivery_name": d["name"].strip(FORM_WS), "delivery_phone": d["phone"].strip(FORM_WS),
                            "delivery_address": d["address"].strip(FORM_WS),
                            "delivery_city": d["city"].strip(FORM_WS),
                            "notes": (d.get("notes") or "").strip(FORM_WS), "created_at": r["ts"]}
        for c in demand:
            p = self.products[c["product_id"]]
            self.next_line += 1
            if p["base_price"] > 0:
                ratio = (c["locked_price"] / p["base_price"]).quantize(Decimal("0.000001"), ROUND_HALF_UP)
                pct = ((1 - ratio) * 100).quantize(Decimal("1"), ROUND_HALF_UP)
            else:
                pct = Decimal(0)
            self.lines.append({"id": self.next_line, "order_id": oid, "product_id": c["product_id"],
                               "product_name": p["name"], "quantity": c["quantity"],
                               "unit_price": c["locked_price"], "discount_pct": pct})
            p["stock"] -= c["quantity"]
        epoch = int((r["ts"] - dt.datetime(1970, 1, 1)).total_seconds())
        ref = f"COD-{oid}-{epoch}"
        self.next_payment += 1
        self.payments[self.next_payment] = {"id": self.next_payment, "order_id": oid, "amount": total,
                                            "method": "cod", "status": "pending", "transaction_ref": ref,
                                            "paid_at": None}
        self.next_tracking += 1
        self.tracking.append({"id": self.next_tracking, "order_id": oid, "status": "pending",
                              "note": "Order placed — Cash on Delivery", "changed_by": r["actor_id"],
                              "changed_at": r["ts"]})
        for cid in [c["id"] for c in self.cart.values() if c["customer_id"] == r["actor_id"]]:
            del self.cart[cid]
        return True, None, oid, ref

    # Orders -----------------------------------------------------------------
    def seller_owns(self, seller, oid):
        return any(line["order_id"] == oid and line["product_id"] in self.products
                   and self.products[line["product_id"]]["seller_id"] == seller for line in self.lines)

    def status_change(self, r, strict=False):
        """Returns (accepted, status after)."""
        o = self.orders.get(r["order_id"])
        if o is None:
            return False, None
        role = self.role(r["actor_id"])
        if r["kind"] == "cancel":
            ok = role == "customer" and o["customer_id"] == r["actor_id"] and o["status"] == "pending"
            op, new, note = "cancel", "cancelled", "Cancelled by customer"
        else:
            op = r["channel"]
            new = (r["status"] or "").strip(" ")
            note = (r["note"] or "").strip(FORM_WS)
            state = o["status"]
            if op == "seller":
                ok = (role == "seller" and new in STATUSES[1:] and self.seller_owns(r["actor_id"], o["id"]))
            elif op == "admin":
                ok = role == "admin" and new in STATUSES
            elif op == "api":
                ok = (((role == "seller" and self.seller_owns(r["actor_id"], o["id"])) or role == "admin")
                      and new in STATUSES and new != state)
            else:
                ok = False
            if ok and strict:
                if state in ("delivered", "cancelled"):
                    ok = False
                elif op == "seller":
                    nxt = PATH[PATH.index(state) + 1] if state in PATH[:-1] else None
                    ok = new == nxt or (new == "cancelled" and state == "pending")
                elif op == "admin":
                    ok = new != state
        if not ok:
            return False, o["status"]
        o["status"] = new
        self.next_tracking += 1
        self.tracking.append({"id": self.next_tracking, "order_id": o["id"], "status": new, "note": note,
                              "changed_by": r["actor_id"], "changed_at": r["ts"]})
        if new == "cancelled":
            for line in self.lines:
                if line["order_id"] != o["id"] or line["product_id"] not in self.products:
                    continue
                p = self.products[line["product_id"]]
                if op == "seller" and p["seller_id"] != r["actor_id"]:
                    continue
                p["stock"] += line["quantity"]
        pay = [p for p in self.payments.values() if p["order_id"] == o["id"]]
        for p in pay:
            if new == "delivered":
                p["status"], p["paid_at"] = "success", r["ts"]
            elif new == "cancelled" and op != "seller":
                p["status"] = "failed"
        return True, new

    # Products -----------------------------------------------------------------
    def upsert_product(self, r):
        role = self.role(r["actor_id"])
        ls = r["listing"]
        if role not in ("seller", "admin") or ls is None:
            return "rejected", r["product_id"]
        valid = (not blank(ls["name"]) and ls["category_id"] in self.categories
                 and ls["base_price"] is not None and ls["base_price"] > 0
                 and (ls["stock"] if ls["stock"] is not None else 0) >= 0 and ls["expires_at"] is not None)
        if not valid:
            return "rejected", r["product_id"]
        fields = {"name": ls["name"].strip(FORM_WS), "category_id": ls["category_id"],
                  "base_price": ls["base_price"], "stock": ls["stock"] if ls["stock"] is not None else 0,
                  "expires_at": ls["expires_at"],
                  "description": (ls["description"] or "").strip(FORM_WS)}
        pid = r["product_id"]
        if pid is not None and pid > 0:
            p = self.products.get(pid)
            if p is None or not (role == "admin" or p["seller_id"] == r["actor_id"]):
                return "rejected", pid
            p.update(fields)
            return "updated", pid
        seller = ls["seller_id"] if role == "admin" and ls["seller_id"] is not None else r["actor_id"]
        if seller not in self.accounts:
            return "rejected", pid
        new_id = max(self.products, default=0) + 1
        self.products[new_id] = dict(fields, id=new_id, seller_id=seller, listed_at=r["ts"], is_active=True)
        return "inserted", new_id

    def deactivate_product(self, r):
        p = self.products.get(r["product_id"])
        role = self.role(r["actor_id"])
        if p is None or not (role == "admin" or (role == "seller" and p["seller_id"] == r["actor_id"])):
            return "rejected"
        p["is_active"] = False
        return "accepted"

    def sweep(self, at):
        for p in self.products.values():
            if p["is_active"] and p["expires_at"] < at:
                p["is_active"] = False

    # Alerts -------------------------------------------------------------------
    def alert_set(self, r):
        ok = (self.role(r["actor_id"]) == "customer" and r["threshold"] is not None
              and 10 <= r["threshold"] <= 90 and r["product_id"] in self.products)
        if not ok:
            return "rejected", None
        for a in self.alerts.values():
            if a["user_id"] == r["actor_id"] and a["product_id"] == r["product_id"]:
                a.update(target_discount=r["threshold"], triggered=False)
                return "updated", a["id"]
        self.next_alert += 1
        self.alerts[self.next_alert] = {"id": self.next_alert, "user_id": r["actor_id"],
                                        "product_id": r["product_id"], "target_discount": r["threshold"],
                                        "triggered": False, "created_at": r["ts"]}
        return "created", self.next_alert

    def alert_remove(self, r):
        if r["alert_id"] is not None:
            a = self.alerts.get(r["alert_id"])
            if a is not None and a["user_id"] == r["actor_id"]:
                del self.alerts[a["id"]]
                return "removed", a["id"]
            return "rejected", None
        for a in list(self.alerts.values()):
            if a["user_id"] == r["actor_id"] and a["product_id"] == r["product_id"]:
                del self.alerts[a["id"]]
                return "removed", a["id"]
        return "rejected", None

    def trigger(self, at):
        fired = []
        for a in self.alerts.values():
            p = self.products.get(a["product_id"])
            if a["triggered"] or p is None or p["category_id"] not in self.categories:
                continue
            if display_discount(p["listed_at"], p["expires_at"], at) >= a["target_discount"]:
                a["triggered"] = True
                fired.append(a["id"])
        return fired

    # Accounts -------------------------------------------------------------------
    def register(self, r):
        s = r["signup"] or {}
        ws = " \t\n"
        name, email = s.get("name"), s.get("email")
        if blank(name, ws) or blank(email, ws):
            return "rejected", "missing_fields", None, None
        name, email = name.strip(ws), email.strip(ws)
        key = fold_text(email).rstrip(" ")
        if any(fold_text(a["email"]).rstrip(" ") == key for a in self.accounts.values()):
            return "rejected", "email_taken", None, None
        role = "seller" if s.get("role") == "seller" else "customer"
        new_id = max(self.accounts, default=0) + 1
        self.accounts[new_id] = {"id": new_id, "name": name, "email": email, "role": role, "phone": None,
                                 "address": None, "is_active": True, "created_at": r["ts"]}
        return "created", None, new_id, role

    def toggle(self, r):
        target = self.accounts.get(r["target_user_id"])
        ok = (self.role(r["actor_id"]) == "admin" and target is not None
              and r["target_user_id"] != r["actor_id"])
        if ok:
            target["is_active"] = not target["is_active"]
        return ok, (target["is_active"] if target is not None else None)
