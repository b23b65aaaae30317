"""DuckDB statements stating what the warehouse jobs return.

They are an independent second implementation used by the tests: each
statement runs over the raw tables registered as DuckDB views under their
own names (``raw_orders`` and so on) and must give the same rows as the
Spark job of the same name. Histories are computed here per key and per
run (every key against every run), not by the run-change walk the Spark
backfill uses.
"""

from __future__ import annotations

# ---- expression helpers (DuckDB dialect) -------------------------------------


def _t(c: str) -> str:
    """Trim spaces and tabs."""
    return f"trim({c}, ' ' || chr(9))"


def _b(c: str) -> str:
    return f"nullif({_t(c)}, '')"


def _dec(c: str, p: int = 12, s: int = 2) -> str:
    return f"CAST({_b(c)} AS DECIMAL({p},{s}))"


def _big(c: str) -> str:
    return f"CAST(CAST({_b(c)} AS DECIMAL(38,0)) AS BIGINT)"


def _date(c: str) -> str:
    return f"CAST({_b(c)} AS DATE)"


def _cols(spec: list[tuple[str, str]]) -> str:
    return ",\n  ".join(f"{expr} AS {name}" for name, expr in spec)


# ---- staging -----------------------------------------------------------------

STAGING = {
    "stg_customers": ("raw_customers", [
        ("customer_id", _t("customer_id")), ("customer_name", f"upper({_t('customer_name')})"),
        ("gender", _t("gender")), ("dob", _date("dob")), ("email", f"upper({_t('email')})"),
        ("phone", _t("phone")), ("city", _t("city")), ("state", _t("state")),
        ("country", _t("country")), ("join_date", _date("join_date"))]),
    "stg_products": ("raw_products", [
        ("product_id", _t("product_id")), ("product_name", _t("product_name")),
        ("category_id", _t("category_id")), ("supplier_id", _t("supplier_id")),
        ("brand", _t("brand")), ("cost_price", _dec("cost_price", 10)),
        ("selling_price", _dec("selling_price", 10)), ("weight", _dec("weight", 10))]),
    "stg_categories": ("raw_categories", [
        ("category_id", _t("category_id")), ("category_name", _t("category_name"))]),
    "stg_suppliers": ("raw_suppliers", [
        ("supplier_id", _t("supplier_id")), ("supplier_name", _t("supplier_name")),
        ("country", _t("country")), ("email", f"lower({_t('email')})"), ("phone", _t("phone"))]),
    "stg_stores": ("raw_stores", [(c, _t(c)) for c in
                                  ("store_id", "store_name", "city", "state", "country")]),
    "stg_employees": ("raw_employees", [
        ("employee_id", _t("employee_id")), ("store_id", _t("store_id")),
        ("employee_name", _t("employee_name")), ("department", _t("department")),
        ("salary", _dec("salary")), ("joining_date", _date("joining_date"))]),
    "stg_orders_all": ("raw_orders", [
        ("order_id", _t("order_id")), ("customer_id", _t("customer_id")),
        ("store_id", _t("store_id")), ("order_date", _date("order_date")),
        ("order_status", f"upper({_t('order_status')})"),
        ("total_amount", _dec("total_amount"))]),
    "stg_order_items": ("raw_order_items", [
        ("order_item_id", _t("order_item_id")), ("order_id", _t("order_id")),
        ("product_id", _t("product_id")), ("quantity", _big("quantity")),
        ("unit_price", _dec("unit_price")), ("discount", _dec("discount", 5)),
        ("line_total", _dec("line_total"))]),
    "stg_payments": ("raw_payments", [
        ("payment_id", _t("payment_id")), ("order_id", _t("order_id")),
        ("payment_method", _t("payment_method")),
        ("payment_status", f"upper({_t('payment_status')})"),
        ("amount", _dec("amount")), ("payment_date", _date("payment_date"))]),
    "stg_shipments": ("raw_shipments", [
        ("shipment_id", _t("shipment_id")), ("order_id", _t("order_id")),
        ("courier", _t("courier")), ("shipment_date", _date("shipment_date")),
        ("delivery_date", _date("delivery_date")),
        ("delivery_status", f"upper({_t('delivery_status')})")]),
    "stg_inventory": ("raw_inventory", [
        ("inventory_id", _t("inventory_id")), ("store_id", _t("store_id")),
        ("product_id", _t("product_id")), ("stock", _big("stock")),
        ("reorder_level", _big("reorder_level")), ("last_updated", _date("last_updated"))]),
    "stg_reviews": ("raw_reviews", [
        ("review_id", _t("review_id")), ("customer_id", _t("customer_id")),
        ("product_id", _t("product_id")), ("rating", _big("rating")),
        ("review_text", _t("review_text")), ("review_date", _date("review_date"))]),
}

CTE: dict[str, str] = {}
DEPS: dict[str, list[str]] = {}


def _cte(name: str, body: str, deps: list[str] | None = None) -> None:
    CTE[name] = body
    DEPS[name] = deps or []


for _name, (_raw, _spec) in STAGING.items():
    _cte(_name, f"SELECT\n  {_cols(_spec)},\n  _synced_at\nFROM {_raw}")
_cte("stg_orders", "SELECT * FROM stg_orders_all WHERE order_date >= DATE '2025-01-01'",
     ["stg_orders_all"])

# ---- histories -----------------------------------------------------------------

_cte("runs", "SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2026-01-01', "
             "INTERVAL 1 MONTH)) AS t UNION ALL SELECT TIMESTAMP '2026-01-15'")


def _history(name: str, raw: str, key: str, cols: list[tuple[str, str]], checked: list[str]) -> None:
    col_list = ", ".join(c for c, _ in cols)
    prev = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in checked)
    _cte(f"{name}_images", f"SELECT {_cols(cols)}, _synced_at FROM {raw} WHERE {key} IS NOT NULL")
    _cte(f"{name}_seen", f"""SELECT r.t, i.* FROM runs r JOIN {name}_images i ON i._synced_at < r.t
QUALIFY row_number() OVER (PARTITION BY i.{key}, r.t ORDER BY i._synced_at DESC) = 1""",
         ["runs", f"{name}_images"])
    _cte(f"{name}_starts", f"""SELECT * FROM (
  SELECT *, (lag(t) OVER w IS NULL) OR {prev} AS is_start
  FROM {name}_seen WINDOW w AS (PARTITION BY {key} ORDER BY t)) WHERE is_start""",
         [f"{name}_seen"])
    _cte(name, f"""SELECT {col_list}, t AS valid_from,
  lead(t) OVER (PARTITION BY {key} ORDER BY t) AS valid_to
FROM {name}_starts""", [f"{name}_starts"])


_history("customer_snapshot", "raw_customers", "customer_id", [
    ("customer_id", "customer_id"), ("customer_name", "customer_name"), ("gender", "gender"),
    ("dob", _date("dob")), ("email", "email"), ("phone", "phone"), ("city", "city"),
    ("state", "state"), ("country", "country"), ("join_date", _date("join_date"))],
    ["customer_name", "email", "phone", "city", "state"])
_history("product_snapshot", "raw_products", "product_id", [
    ("product_id", "product_id"), ("product_name", "product_name"),
    ("category_id", "category_id"), ("supplier_id", "supplier_id"), ("brand", "brand"),
    ("cost_price", _dec("cost_price", 10)), ("selling_price", _dec("selling_price", 10)),
    ("weight", _dec("weight", 10))],
    ["product_name", "brand", "selling_price", "cost_price"])
_history("employee_snapshot", "raw_employees", "employee_id", [
    ("employee_id", "employee_id"), ("store_id", "store_id"),
    ("employee_name", "employee_name"), ("department", "department"),
    ("salary", _dec("salary")), ("joining_date", _date("joining_date"))],
    ["employee_name", "salary", "department"])

# ---- dimensions ------------------------------------------------------------------

_BUILD = "TIMESTAMP '2026-01-15 00:00:00'"


def _status(label: str) -> str:
    return f"CASE WHEN valid_to IS NULL THEN 'Current' ELSE 'Expired' END AS {label}"


_cte("dim_customer", f"""SELECT md5(customer_id) AS customer_sk, customer_id, customer_name,
  gender, dob, email, phone, city, state, country, join_date, valid_from, valid_to,
  {_status('customer_status')}, {_BUILD} AS created_at, {_BUILD} AS updated_at
FROM customer_snapshot""", ["customer_snapshot"])
_cte("dim_employee", f"""SELECT md5(employee_id) AS employee_sk, employee_id, store_id,
  employee_name, department, salary, joining_date, valid_from, valid_to,
  {_status('employee_status')}, {_BUILD} AS created_at, {_BUILD} AS updated_at
FROM employee_snapshot""", ["employee_snapshot"])
_cte("dim_product", f"""SELECT md5(p.product_id) AS product_sk, p.product_id, p.product_name,
  c.category_name, s.supplier_name, coalesce(p.brand, 'UNKNOWN') AS brand, p.cost_price,
  p.selling_price, p.weight, p.valid_from, p.valid_to, {_status('product_status')},
  {_BUILD} AS created_at, {_BUILD} AS updated_at
FROM product_snapshot p
LEFT JOIN (SELECT category_id, max(category_name) AS category_name FROM stg_categories
           GROUP BY category_id) c ON p.category_id = c.category_id
LEFT JOIN (SELECT supplier_id, max(supplier_name) AS supplier_name FROM stg_suppliers
           GROUP BY supplier_id) s ON p.supplier_id = s.supplier_id""",
     ["product_snapshot", "stg_categories", "stg_suppliers"])
_cte("dim_store", """SELECT md5(store_id) AS store_sk, store_id, store_name, city, state,
  'FINLAND' AS country FROM stg_stores""", ["stg_stores"])
_cte("dim_supplier", """SELECT md5(supplier_id) AS supplier_sk, supplier_id, supplier_name,
  country, email, phone FROM stg_suppliers""", ["stg_suppliers"])
_cte("dim_category", """SELECT md5(category_id) AS category_sk, category_id, category_name
FROM stg_categories""", ["stg_categories"])
_cte("dim_date", """SELECT d AS calendar_date, CAST(year(d) AS INTEGER) AS year,
  CAST(month(d) AS INTEGER) AS month, strftime(d, '%b') AS month_name,
  CAST(quarter(d) AS INTEGER) AS quarter, CAST(day(d) AS INTEGER) AS day,
  strftime(d, '%a') AS day_name, CAST(weekofyear(d) AS INTEGER) AS week
FROM (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-12-31',
  INTERVAL 1 DAY)) AS DATE) AS d)""")

# ---- facts -------------------------------------------------------------------------


def _latest(src: str, key: str) -> str:
    return (f"SELECT * FROM {src} QUALIFY row_number() OVER "
            f"(PARTITION BY {key} ORDER BY _synced_at DESC) = 1")


_cte("cur_orders", _latest("stg_orders", "order_id"), ["stg_orders"])
_cte("cur_items", _latest("stg_order_items", "order_item_id"), ["stg_order_items"])
_cte("fact_sales", """SELECT i.order_item_id, i.order_id, dc.customer_sk, ds.store_sk,
  dp.product_sk, o.order_date, i.quantity, CAST(round(i.unit_price, 2) AS DECIMAL(12,2)) AS unit_price,
  i.discount, CAST(round(i.line_total, 2) AS DECIMAL(12,2)) AS line_total, o.order_status,
  CASE WHEN o._synced_at IS NULL OR i._synced_at IS NULL THEN NULL
       ELSE greatest(o._synced_at, i._synced_at) END AS _synced_at
FROM cur_items i JOIN cur_orders o ON i.order_id = o.order_id
LEFT JOIN (SELECT customer_id, customer_sk FROM dim_customer WHERE valid_to IS NULL) dc
  ON o.customer_id = dc.customer_id
LEFT JOIN (SELECT product_id, product_sk FROM dim_product WHERE valid_to IS NULL) dp
  ON i.product_id = dp.product_id
LEFT JOIN (SELECT store_id, max(store_sk) AS store_sk FROM dim_store GROUP BY store_id) ds
  ON o.store_id = ds.store_id""", ["cur_items", "cur_orders", "dim_customer", "dim_product",
                                  "dim_store"])
_cte("fact_inventory", """SELECT v.inventory_id, ds.store_sk, dp.product_sk, v.stock,
  v.reorder_level, v.last_updated
FROM (""" + _latest("stg_inventory", "inventory_id") + """) v
LEFT JOIN (SELECT store_id, max(store_sk) AS store_sk FROM dim_store GROUP BY store_id) ds
  ON v.store_id = ds.store_id
LEFT JOIN (SELECT product_id, product_sk FROM dim_product WHERE valid_to IS NULL) dp
  ON v.product_id = dp.product_id""", ["stg_inventory", "dim_store", "dim_product"])
_cte("fact_payments", "SELECT payment_id, order_id, payment_method, payment_status, amount, "
     "payment_date FROM (" + _latest("stg_payments", "payment_id") + ")", ["stg_payments"])
_cte("fact_reviews", """SELECT r.review_id, c.customer_sk, p.product_sk, r.rating, r.review_date
FROM stg_reviews r
LEFT JOIN dim_customer c ON r.customer_id = c.customer_id
  AND c.valid_from <= CAST(r.review_date AS TIMESTAMP)
  AND CAST(r.review_date AS TIMESTAMP) < coalesce(c.valid_to, TIMESTAMP '9999-12-31')
LEFT JOIN dim_product p ON r.product_id = p.product_id
  AND p.valid_from <= CAST(r.review_date AS TIMESTAMP)
  AND CAST(r.review_date AS TIMESTAMP) < coalesce(p.valid_to, TIMESTAMP '9999-12-31')""",
     ["stg_reviews", "dim_customer", "dim_product"])

# ---- marts and analyses -------------------------------------------------------------

_SUM = "CAST(sum({}) AS DECIMAL(22,2))"
_cte("cur_customer", "SELECT * FROM dim_customer WHERE valid_to IS NULL", ["dim_customer"])
_cte("cur_product", "SELECT * FROM dim_product WHERE valid_to IS NULL", ["dim_product"])
_cte("mart_monthly_sales", f"""SELECT d.year, d.month, d.month_name,
  {_SUM.format('f.line_total')} AS total_sales, count(DISTINCT f.order_id) AS total_orders,
  CAST(sum(f.quantity) AS BIGINT) AS total_quantity
FROM fact_sales f JOIN dim_date d ON f.order_date = d.calendar_date
GROUP BY d.year, d.month, d.month_name""", ["fact_sales", "dim_date"])
_cte("mart_customer_lifetime_value", f"""SELECT c.customer_id, c.customer_name,
  count(DISTINCT f.order_id) AS total_orders, {_SUM.format('f.line_total')} AS lifetime_value
FROM fact_sales f JOIN cur_customer c ON f.customer_sk = c.customer_sk
GROUP BY c.customer_id, c.customer_name""", ["fact_sales", "cur_customer"])
_cte("mart_top_products", f"""SELECT p.product_id, p.product_name, p.category_name,
  CAST(sum(f.quantity) AS BIGINT) AS quantity_sold, {_SUM.format('f.line_total')} AS revenue
FROM fact_sales f JOIN cur_product p ON f.product_sk = p.product_sk
GROUP BY p.product_id, p.product_name, p.category_name""", ["fact_sales", "cur_product"])
_cte("mart_store_performance", f"""SELECT s.store_name, s.city,
  count(DISTINCT f.order_id) AS total_orders, {_SUM.format('f.line_total')} AS total_sales
FROM fact_sales f JOIN dim_store s ON f.store_sk = s.store_sk
GROUP BY s.store_name, s.city""", ["fact_sales", "dim_store"])
_cte("mart_payment_analysis", f"""SELECT payment_method, payment_status,
  count(*) AS total_transactions, {_SUM.format('amount')} AS total_amount
FROM fact_payments GROUP BY payment_method, payment_status""", ["fact_payments"])
_cte("mart_inventory_summary", """SELECT s.store_name, p.product_name, f.stock, f.reorder_level,
  CASE WHEN f.stock < f.reorder_level THEN 'REORDER' ELSE 'SUFFICIENT' END AS inventory_status
FROM fact_inventory f JOIN dim_store s ON f.store_sk = s.store_sk
JOIN cur_product p ON f.product_sk = p.product_sk""",
     ["fact_inventory", "dim_store", "cur_product"])
_cte("daily_sales", f"""SELECT order_date, {_SUM.format('line_total')} AS sales
FROM fact_sales GROUP BY order_date""", ["fact_sales"])
_cte("monthly_sales", f"""SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
  {_SUM.format('line_total')} AS total_sales, count(DISTINCT order_id) AS total_orders
FROM fact_sales GROUP BY 1""", ["fact_sales"])
_cte("inventory_status", "SELECT * FROM mart_inventory_summary", ["mart_inventory_summary"])
_cte("category_sales", f"""SELECT p.category_name, {_SUM.format('f.line_total')} AS revenue
FROM fact_sales f JOIN cur_product p ON f.product_sk = p.product_sk
WHERE p.category_name IS NOT NULL
  AND p.category_name IN (SELECT category_name FROM stg_categories)
GROUP BY p.category_name""", ["fact_sales", "cur_product", "stg_categories"])
_cte("customer_ltv", f"""SELECT c.customer_id, {_SUM.format('f.line_total')} AS lifetime_value
FROM fact_sales f JOIN cur_customer c ON f.customer_sk = c.customer_sk
GROUP BY c.customer_id""", ["fact_sales", "cur_customer"])
_cte("top_products", f"""SELECT p.product_name, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
  {_SUM.format('f.line_total')} AS total_sales
FROM fact_sales f JOIN cur_product p ON f.product_sk = p.product_sk
GROUP BY p.product_name ORDER BY total_sales DESC NULLS FIRST, p.product_name LIMIT 10""",
     ["fact_sales", "cur_product"])
_cte("top_stores", f"""SELECT s.store_name, {_SUM.format('f.line_total')} AS total_sales
FROM fact_sales f JOIN dim_store s ON f.store_sk = s.store_sk GROUP BY s.store_name""",
     ["fact_sales", "dim_store"])
_cte("store_category_sales", f"""SELECT s.store_name, p.category_name,
  count(DISTINCT f.order_id) AS total_orders, {_SUM.format('f.line_total')} AS revenue
FROM fact_sales f JOIN dim_store s ON f.store_sk = s.store_sk
JOIN cur_product p ON f.product_sk = p.product_sk
GROUP BY s.store_name, p.category_name""", ["fact_sales", "dim_store", "cur_product"])
_cte("sales_by_city_at_purchase", f"""SELECT c.city, count(DISTINCT f.order_id) AS total_orders,
  {_SUM.format('f.line_total')} AS total_sales
FROM fact_sales f LEFT JOIN dim_customer c ON f.customer_sk = c.customer_sk
  AND c.valid_from <= CAST(f.order_date AS TIMESTAMP)
  AND CAST(f.order_date AS TIMESTAMP) < coalesce(c.valid_to, TIMESTAMP '9999-12-31')
GROUP BY c.city""", ["fact_sales", "dim_customer"])
_cte("orders_without_payment", """SELECT order_id, order_date, order_status, total_amount
FROM (""" + _latest("stg_orders_all", "order_id") + """) o
WHERE NOT EXISTS (SELECT 1 FROM stg_payments p WHERE p.order_id = o.order_id)""",
     ["stg_orders_all", "stg_payments"])
_cte("customer_version_as_of", """SELECT customer_id, customer_name, email, phone, city, state,
  valid_from FROM customer_snapshot
WHERE valid_from <= TIMESTAMP '2025-07-01' AND (valid_to IS NULL OR TIMESTAMP '2025-07-01' < valid_to)""",
     ["customer_snapshot"])
_cte("product_price_history", """SELECT product_id, valid_from AS changed_at, old_price,
  selling_price AS new_price, CAST(selling_price - old_price AS DECIMAL(11,2)) AS price_change
FROM (SELECT *, lag(selling_price) OVER w AS old_price, row_number() OVER w AS n
      FROM product_snapshot WINDOW w AS (PARTITION BY product_id ORDER BY valid_from))
WHERE n > 1 AND old_price IS DISTINCT FROM selling_price""", ["product_snapshot"])
_cte("customers_current_state", """SELECT customer_id, customer_name, gender, dob, email, phone,
  city, state, country, join_date, _synced_at, images FROM (
  SELECT *, count(*) OVER (PARTITION BY customer_id) AS images FROM raw_customers
  WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _synced_at DESC) = 1)""")

_cte("history_backfill", """SELECT 'customer' AS history, customer_id AS record_id, valid_from,
  valid_to, * EXCLUDE (customer_id, valid_from, valid_to) FROM customer_snapshot
UNION ALL BY NAME
SELECT 'product' AS history, product_id AS record_id, valid_from, valid_to,
  * EXCLUDE (product_id, valid_from, valid_to) FROM product_snapshot
UNION ALL BY NAME
SELECT 'employee' AS history, employee_id AS record_id, valid_from, valid_to,
  * EXCLUDE (employee_id, valid_from, valid_to) FROM employee_snapshot""",
     ["customer_snapshot", "product_snapshot", "employee_snapshot"])

# ---- orders, payments, shipments ---------------------------------------------------------

_cte("shipment_delivery_times", """SELECT upper(courier) AS courier,
  CAST(date_trunc('month', shipment_date) AS DATE) AS month, count(*) AS shipments,
  count(*) FILTER (delivery_date >= shipment_date) AS delivered,
  count(*) FILTER (delivery_date < shipment_date) AS flagged,
  avg(delivery_date - shipment_date) FILTER (delivery_date >= shipment_date) AS avg_days,
  CAST(median(delivery_date - shipment_date) FILTER (delivery_date >= shipment_date) AS DOUBLE)
    AS median_days,
  CAST(max(delivery_date - shipment_date) FILTER (delivery_date >= shipment_date) AS INTEGER)
    AS max_days
FROM stg_shipments s
WHERE NOT EXISTS (SELECT 1 FROM stg_shipments later WHERE later.shipment_id = s.shipment_id
                  AND later._synced_at > s._synced_at)
GROUP BY 1, 2""", ["stg_shipments"])
_cte("order_money_mismatches", f"""SELECT order_id, total_amount, lines_total, paid_amount FROM (
  SELECT order_id, total_amount FROM ({_latest('stg_orders_all', 'order_id')})) o
FULL JOIN (SELECT order_id, CAST(sum(line_total) AS DECIMAL(22,2)) AS lines_total
  FROM ({_latest('stg_order_items', 'order_item_id')}) GROUP BY order_id) USING (order_id)
FULL JOIN (SELECT order_id, CAST(sum(amount) FILTER (payment_status = 'COMPLETED')
    AS DECIMAL(22,2)) AS paid_amount
  FROM ({_latest('stg_payments', 'payment_id')}) GROUP BY order_id) USING (order_id)
WHERE order_id IS NOT NULL AND (total_amount IS NULL OR lines_total IS DISTINCT FROM total_amount
  OR paid_amount <> total_amount)""", ["stg_orders_all", "stg_order_items", "stg_payments"])
_cte("related_products", f"""SELECT product_id, CAST(rank AS INTEGER) AS rank, other_product_id,
  orders, orders / n AS share FROM (
  SELECT a.product_id, b.product_id AS other_product_id, count(DISTINCT a.order_id) AS orders,
    row_number() OVER (PARTITION BY a.product_id
                       ORDER BY count(DISTINCT a.order_id) DESC, b.product_id) AS rank
  FROM ({_latest('stg_order_items', 'order_item_id')}) a
  JOIN ({_latest('stg_order_items', 'order_item_id')}) b
    ON a.order_id = b.order_id AND a.product_id <> b.product_id
  GROUP BY a.product_id, b.product_id)
JOIN (SELECT product_id, count(DISTINCT order_id) AS n
  FROM ({_latest('stg_order_items', 'order_item_id')}) GROUP BY product_id) USING (product_id)
WHERE rank <= 5""", ["stg_order_items"])

# ---- checks ---------------------------------------------------------------------------

_cte("check_sales_positive", "SELECT order_item_id, order_id, line_total FROM fact_sales "
     "WHERE line_total < 0", ["fact_sales"])
_cte("check_inventory_stock", "SELECT inventory_id, stock FROM fact_inventory WHERE stock < 0",
     ["fact_inventory"])
_cte("check_customer_email", "SELECT customer_id, valid_from, email FROM dim_customer "
     "WHERE email NOT LIKE '%@%'", ["dim_customer"])
_cte("check_duplicate_order_items", "SELECT order_item_id, count(*) AS cnt FROM fact_sales "
     "GROUP BY order_item_id HAVING count(*) > 1", ["fact_sales"])
_cte("check_revenue", "SELECT order_item_id, line_total, discount FROM fact_sales "
     "WHERE line_total < discount", ["fact_sales"])

_KEYS = [("stg_customers", "customer_id"), ("stg_products", "product_id"),
         ("stg_categories", "category_id"), ("stg_suppliers", "supplier_id"),
         ("stg_stores", "store_id"), ("stg_employees", "employee_id"),
         ("stg_orders", "order_id"), ("stg_order_items", "order_item_id"),
         ("stg_payments", "payment_id"), ("stg_shipments", "shipment_id"),
         ("stg_inventory", "inventory_id"), ("stg_reviews", "review_id")]
_REFS = [("stg_products", "category_id", "stg_categories", "category_id"),
         ("stg_products", "supplier_id", "stg_suppliers", "supplier_id"),
         ("stg_employees", "store_id", "stg_stores", "store_id"),
         ("stg_orders", "customer_id", "stg_customers", "customer_id"),
         ("stg_orders", "store_id", "stg_stores", "store_id"),
         ("stg_order_items", "order_id", "stg_orders", "order_id"),
         ("stg_order_items", "product_id", "stg_products", "product_id"),
         ("stg_payments", "order_id", "stg_orders", "order_id"),
         ("stg_shipments", "order_id", "stg_orders", "order_id"),
         ("stg_inventory", "store_id", "stg_stores", "store_id"),
         ("stg_inventory", "product_id", "stg_products", "product_id"),
         ("stg_reviews", "customer_id", "stg_customers", "customer_id"),
         ("stg_reviews", "product_id", "stg_products", "product_id")]


def _pf(x: str) -> str:
    return f"CASE WHEN {x} = 0 THEN 'PASS' ELSE 'FAIL' END"


_key_parts = []
for _v, _k in _KEYS:
    _key_parts.append(f"SELECT '{_v}' AS table_name, 'not_null' AS check_name, "
                      f"count(*) FILTER (WHERE {_k} IS NULL) AS failed_records FROM {_v}")
    _key_parts.append(f"SELECT '{_v}', 'unique', count(*) FROM (SELECT {_k} FROM {_v} "
                      f"WHERE {_k} IS NOT NULL GROUP BY {_k} HAVING count(*) > 1)")
_cte("staging_key_checks", "SELECT table_name, check_name, " + _pf("failed_records") +
     " AS result, CAST(failed_records AS BIGINT) AS failed_records FROM (\n" +
     "\nUNION ALL ".join(_key_parts) + ")", [v for v, _ in _KEYS])
_fk_parts = [f"SELECT '{c}' AS child_table, '{col}' AS \"column\", '{p}' AS parent_table, "
             f"count(*) AS failed_records FROM {c} x WHERE x.{col} IS NOT NULL AND NOT EXISTS "
             f"(SELECT 1 FROM {p} y WHERE y.{pk} = x.{col})" for c, col, p, pk in _REFS]
_cte("staging_foreign_key_checks", "SELECT child_table, \"column\", parent_table, " +
     _pf("failed_records") + " AS result, CAST(failed_records AS BIGINT) AS failed_records FROM (\n" +
     "\nUNION ALL ".join(_fk_parts) + ")", [v for v, _ in _KEYS])

_RAW = [("raw_customers", "customer_id"), ("raw_products", "product_id"),
        ("raw_categories", "category_id"), ("raw_suppliers", "supplier_id"),
        ("raw_stores", "store_id"), ("raw_employees", "employee_id"),
        ("raw_orders", "order_id"), ("raw_order_items", "order_item_id"),
        ("raw_payments", "payment_id"), ("raw_shipments", "shipment_id"),
        ("raw_inventory", "inventory_id"), ("raw_reviews", "review_id")]
_raw_parts = [
    f"SELECT '{t}' AS table_name, 'null_primary_key' AS check_name, "
    f"count(*) FILTER (WHERE {k} IS NULL) AS failed_records FROM {t}"
    for t, k in _RAW if t != "raw_inventory"]
_raw_parts.append("SELECT 'raw_inventory', 'negative_stock', "
                  f"count(*) FILTER (WHERE {_big('stock')} < 0) FROM raw_inventory")
_cte("raw_quality_suite", "SELECT table_name, check_name, " + _pf("failed_records") +
     " AS result, CAST(failed_records AS BIGINT) AS failed_records FROM (\n" +
     "\nUNION ALL ".join(_raw_parts) + ")")

# ---- monitoring --------------------------------------------------------------------------

_AS_OF = "TIMESTAMP '2026-01-15 00:00:00'"
_sync_parts = [f"SELECT '{t}' AS table_name, max(_synced_at) AS last_synced_at FROM {t}"
               for t, _ in _RAW]
_cte("sync_stats", "\nUNION ALL ".join(_sync_parts))
_age = f"CAST(date_diff('microsecond', last_synced_at, {_AS_OF}) AS DOUBLE)"
_cte("table_freshness", f"""SELECT table_name, last_synced_at, {_age} / 60e6 AS age_minutes,
  CASE WHEN last_synced_at IS NULL THEN 'FAIL' WHEN {_age} / 60e6 > 600 THEN 'STALE'
       ELSE 'FRESH' END AS status FROM sync_stats""", ["sync_stats"])
_cte("source_freshness", f"""SELECT table_name, last_synced_at, {_age} / 3600e6 AS age_hours,
  CASE WHEN last_synced_at IS NULL OR {_age} / 3600e6 > 50 THEN 'error'
       WHEN {_age} / 3600e6 > 45 THEN 'warn' ELSE 'pass' END AS status FROM sync_stats""",
     ["sync_stats"])
_cte("sources_ready", f"""SELECT CAST(CASE WHEN count(*) FILTER (WHERE last_synced_at >=
  {_AS_OF} - INTERVAL 1 HOUR) = count(*) THEN 1 ELSE 0 END AS INTEGER) AS ready,
  CAST(count(*) FILTER (WHERE last_synced_at >= {_AS_OF} - INTERVAL 1 HOUR) AS INTEGER)
  AS tables_ready FROM sync_stats""", ["sync_stats"])
_cte("recent_rows_gate", f"""SELECT CAST(h AS INTEGER) AS hours, (SELECT count(*) FROM raw_orders
  WHERE _synced_at >= {_AS_OF} - to_hours(h)) AS recent_rows,
  CASE WHEN (SELECT count(*) FROM raw_orders WHERE _synced_at >= {_AS_OF} - to_hours(h)) > 0
       THEN 'PASS' ELSE 'FAIL' END AS result
FROM (SELECT unnest([50, 500]) AS h)""")
_late = [("raw_orders", "order_date"), ("raw_payments", "payment_date"),
         ("raw_shipments", "shipment_date"), ("raw_inventory", "last_updated"),
         ("raw_reviews", "review_date")]
_cte("late_arrivals_report", """SELECT table_name, CAST(date_trunc('month', d) AS DATE) AS month,
  count(*) AS rows, count(*) FILTER (WHERE delay > 72) AS late_rows, max(delay) AS max_delay_hours
FROM (""" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, {_date(c)} AS d, CAST(date_diff('microsecond', "
    f"CAST({_date(c)} AS TIMESTAMP), _synced_at) AS DOUBLE) / 3600e6 AS delay FROM {t}"
    for t, c in _late) + ") WHERE d IS NOT NULL GROUP BY 1, 2")

_recon = [f"SELECT 'raw_to_stg_{r[4:]}' AS check_name, (SELECT count(*) FROM {r}) AS s, "
          f"(SELECT count(*) FROM stg_{r[4:]}) AS t" for r, _ in _RAW]
_recon += [
    "SELECT 'stg_to_dim_customers', (SELECT count(*) FROM stg_customers), "
    "(SELECT count(*) FROM dim_customer WHERE valid_to IS NULL)",
    "SELECT 'stg_to_dim_products', (SELECT count(*) FROM stg_products), "
    "(SELECT count(*) FROM dim_product WHERE valid_to IS NULL)",
    "SELECT 'stg_to_dim_stores', (SELECT count(*) FROM stg_stores), "
    "(SELECT count(*) FROM dim_store)"]
_cte("reconciliation_report", """SELECT check_name, CAST(s AS BIGINT) AS source_count,
  CAST(t AS BIGINT) AS target_count, CASE WHEN s = t THEN 'PASS' ELSE 'FAIL' END AS result
FROM (""" + "\nUNION ALL ".join(_recon) + """)
UNION ALL SELECT 'fact_sales_not_empty', (SELECT count(*) FROM fact_sales), NULL,
  CASE WHEN (SELECT count(*) FROM fact_sales) > 0 THEN 'PASS' ELSE 'FAIL' END
UNION ALL SELECT 'fact_inventory_not_empty', (SELECT count(*) FROM fact_inventory), NULL,
  CASE WHEN (SELECT count(*) FROM fact_inventory) > 0 THEN 'PASS' ELSE 'FAIL' END
UNION ALL SELECT 'mart_inventory_summary_not_empty', (SELECT count(*) FROM mart_inventory_summary),
  NULL, CASE WHEN (SELECT count(*) FROM mart_inventory_summary) > 0 THEN 'PASS' ELSE 'FAIL' END""",
     [v for v, _ in _KEYS] + ["stg_orders_all", "dim_customer", "dim_product", "dim_store",
                              "fact_sales", "fact_inventory", "mart_inventory_summary"])


_cte("export_csv_roundtrip", "SELECT * FROM mart_monthly_sales", ["mart_monthly_sales"])
_cte("audit_validation_log", """SELECT 'dim_customer' AS table_name, 'null_check' AS check_name,
  CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS result, CAST(n AS BIGINT) AS failed_records, run_date
FROM (SELECT count(*) FILTER (WHERE customer_id IS NULL) AS n FROM dim_customer),
     (VALUES (TIMESTAMP '2026-01-15'), (TIMESTAMP '2026-01-16')) AS d(run_date)
UNION ALL
SELECT 'stg_orders', 'duplicate_check', CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END,
  CAST(n AS BIGINT), run_date
FROM (SELECT count(*) AS n FROM (SELECT order_id FROM stg_orders GROUP BY order_id
                                 HAVING count(*) > 1)),
     (VALUES (TIMESTAMP '2026-01-15'), (TIMESTAMP '2026-01-16')) AS d(run_date)""",
     ["dim_customer", "stg_orders"])
_checks5 = [("fact_sales", "check_sales_positive"), ("fact_inventory", "check_inventory_stock"),
            ("dim_customer", "check_customer_email"), ("fact_sales", "check_duplicate_order_items"),
            ("fact_sales", "check_revenue")]
_cte("check_summaries", "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS check_name, CASE WHEN count(*) = 0 THEN 'PASS' "
    f"ELSE 'FAIL' END AS result, CAST(count(*) AS BIGINT) AS failed_records FROM {c}"
    for t, c in _checks5), [c for _, c in _checks5])
_REFRESHED = ["customer_snapshot", "product_snapshot", "employee_snapshot", "dim_store",
              "dim_supplier", "dim_category", "dim_date", "dim_customer", "dim_product",
              "dim_employee", "fact_sales", "fact_inventory", "fact_payments", "fact_reviews",
              "mart_monthly_sales", "mart_customer_lifetime_value", "mart_top_products",
              "mart_store_performance", "mart_payment_analysis", "mart_inventory_summary"]
_cte("refresh_warehouse", "\nUNION ALL ".join(
    f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {n}"
    for n in _REFRESHED), _REFRESHED)


_cte("order_fulfilment", """SELECT o.order_id, o.order_date, o.order_status, p.paid_date, p.refunded_date,
  s.shipped_date, s.delivered_date, CAST(p.paid_date - o.order_date AS INTEGER) AS days_to_payment,
  CAST(s.shipped_date - o.order_date AS INTEGER) AS days_to_shipment,
  CAST(s.delivered_date - o.order_date AS INTEGER) AS days_to_delivery
FROM (SELECT * FROM stg_orders_all QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _synced_at DESC) = 1) o
LEFT JOIN (SELECT order_id, min(payment_date) FILTER (WHERE payment_status = 'COMPLETED') AS paid_date,
    min(payment_date) FILTER (WHERE payment_status = 'REFUNDED') AS refunded_date
  FROM (SELECT * FROM stg_payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY _synced_at DESC) = 1)
  GROUP BY order_id) p ON p.order_id = o.order_id
LEFT JOIN (SELECT order_id, min(shipment_date) AS shipped_date,
    CASE WHEN count(*) = count(delivery_date) THEN max(delivery_date) END AS delivered_date
  FROM (SELECT * FROM stg_shipments s WHERE NOT EXISTS (
    SELECT 1 FROM stg_shipments n WHERE n.shipment_id = s.shipment_id AND n._synced_at > s._synced_at))
  GROUP BY order_id) s ON s.order_id = o.order_id""", ["stg_orders_all", "stg_payments", "stg_shipments"])
_cte("customer_retention", """SELECT c.cohort_month, CAST(g.n AS INTEGER) AS months_since, c.cohort_size,
  count(DISTINCT o.customer_id) AS active_customers, count(DISTINCT o.customer_id) / c.cohort_size AS retention,
  CAST(coalesce(sum(o.total_amount), 0) AS DECIMAL(22,2)) AS total_amount
FROM (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL) c
JOIN range(0, 1000) g(n) ON c.cohort_month + to_months(CAST(g.n AS INTEGER)) <= (SELECT max(month) FROM cohort_orders)
LEFT JOIN (SELECT * FROM cohort_orders JOIN cohorts USING (customer_id)) o
  ON o.cohort_month = c.cohort_month AND o.month = c.cohort_month + to_months(CAST(g.n AS INTEGER))
GROUP BY c.cohort_month, g.n, c.cohort_size""", ["cohorts"])
_cte("cohort_orders", """SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, total_amount
FROM (SELECT * FROM stg_orders_all QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _synced_at DESC) = 1)
WHERE customer_id IS NOT NULL""", ["stg_orders_all"])
_cte("cohorts", "SELECT customer_id, min(month) AS cohort_month FROM cohort_orders GROUP BY customer_id", ["cohort_orders"])
_cte("category_margin", """SELECT month, category_name, sales, cost, CAST(sales - cost AS DECIMAL(22,2)) AS margin,
  CASE WHEN sales <> 0 THEN CAST(sales - cost AS DOUBLE) / CAST(sales AS DOUBLE) END AS margin_rate, uncosted_sales
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, category_name,
    CAST(coalesce(sum(line_total) FILTER (WHERE cost IS NOT NULL), 0) AS DECIMAL(22,2)) AS sales,
    CAST(coalesce(sum(cost), 0) AS DECIMAL(22,2)) AS cost,
    CAST(coalesce(sum(line_total) FILTER (WHERE cost IS NULL), 0) AS DECIMAL(22,2)) AS uncosted_sales
  FROM (SELECT f.order_date, f.line_total, p.category_name, f.quantity * p.cost_price AS cost
    FROM fact_sales f LEFT JOIN dim_product p ON p.product_sk = f.product_sk AND p.valid_from <= f.order_date
      AND (p.valid_to IS NULL OR f.order_date < p.valid_to))
  GROUP BY 1, 2)""", ["fact_sales", "dim_product"])


def _closure(name: str, seen: list[str]) -> None:
    for d in DEPS.get(name, []):
        _closure(d, seen)
    if name not in seen:
        seen.append(name)


def statement(name: str, order_by: str = "") -> str:
    """A self-contained DuckDB statement for model ``name``."""
    order: list[str] = []
    _closure(name, order)
    ctes = ",\n".join(f"{n} AS (\n{CTE[n]}\n)" for n in order)
    tail = f" ORDER BY {order_by}" if order_by else ""
    return f"WITH {ctes}\nSELECT * FROM {name}{tail}"


# Job name -> statement. Staged orders keep their cutoff.
STATEMENTS: dict[str, str] = {
    name: statement(name) for name in [
        "stg_customers", "stg_products", "stg_categories", "stg_suppliers", "stg_stores",
        "stg_employees", "stg_orders", "stg_order_items", "stg_payments", "stg_shipments",
        "stg_inventory", "stg_reviews", "customer_snapshot", "product_snapshot",
        "employee_snapshot", "customer_version_as_of", "product_price_history",
        "customers_current_state", "dim_customer", "dim_product", "dim_employee", "dim_store",
        "dim_supplier", "dim_category", "fact_sales", "fact_inventory", "fact_payments",
        "fact_reviews", "mart_monthly_sales", "mart_customer_lifetime_value",
        "mart_top_products", "mart_store_performance", "mart_payment_analysis",
        "mart_inventory_summary", "daily_sales", "monthly_sales", "inventory_status",
        "category_sales", "customer_ltv", "top_products", "top_stores", "store_category_sales",
        "sales_by_city_at_purchase", "orders_without_payment", "check_sales_positive",
        "check_inventory_stock", "check_customer_email", "check_duplicate_order_items",
        "check_revenue", "staging_key_checks", "staging_foreign_key_checks",
        "raw_quality_suite", "table_freshness", "source_freshness", "sources_ready",
        "recent_rows_gate", "late_arrivals_report", "reconciliation_report",
        "dim_date", "history_backfill", "shipment_delivery_times", "order_money_mismatches",
        "related_products", "order_fulfilment", "customer_retention", "category_margin", "export_csv_roundtrip", "audit_validation_log", "check_summaries", "refresh_warehouse",
    ]
}
