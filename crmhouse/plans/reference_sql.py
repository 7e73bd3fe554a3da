"""Reference SQL (DuckDB dialect) for the warehouse tables and the reports over them.

These queries restate each table's rules in plain SQL over the raw extracts, registered as
views under their own names: one global window per numbering, a full range join for staff on
duty, and the same keyed md5 draws. They are deliberately naive, so they check the
distributed Spark plans rather than repeat them. They hold for the default seed (42) and
as_of (2026-09-30).
"""

from __future__ import annotations

from crmhouse.plans.staging_reports import marker_sql, parse_sql

SEED = "42"
AS_OF = "DATE '2026-09-30'"


def h(salt: str, key: str) -> str:
    """The keyed 60-bit draw hash."""
    return f"CAST(('0x' || substr(md5(concat_ws('|', '{SEED}', '{salt}', CAST({key} AS VARCHAR))), 1, 15)) AS BIGINT)"


def missing(c: str) -> str:
    return f"({c} IS NULL OR {marker_sql(c)})"


WAREHOUSE_CTES = f"""
WITH
w_region AS (
  SELECT row_number() OVER (ORDER BY name) AS id, name FROM crm_region
  WHERE name IS NOT NULL AND length(name) <= 100),
region_rejected AS (SELECT name FROM crm_region WHERE name IS NULL OR length(name) > 100),
c_dist AS (SELECT DISTINCT src_key, date_create, first_name, last_name, second_name FROM crm_contact),
c_ver AS (SELECT src_key, count(*) AS versions FROM c_dist GROUP BY src_key),
c_flag AS (
  SELECT d.*,
    DATE '1960-01-01' + CAST(100 + {h('customers.birthday', 'd.src_key')} % 14500 AS INTEGER) AS birthday,
    {h('customers.region_id', 'd.src_key')} % (SELECT count(*) FROM w_region) + 1 AS region_id,
    concat_ws(',',
      CASE WHEN v.versions > 1 THEN 'conflicting_key' END,
      CASE WHEN d.date_create IS NULL OR {missing('d.first_name')} OR {missing('d.last_name')} OR {missing('d.second_name')} THEN 'missing' END,
      CASE WHEN length(d.date_create) > 50 OR length(d.first_name) > 50 OR length(d.last_name) > 50 OR length(d.second_name) > 50 THEN 'too_long' END
    ) AS reasons
  FROM c_dist d JOIN c_ver v USING (src_key)),
w_customers AS (
  SELECT row_number() OVER (ORDER BY date_create, src_key) AS id, date_create, first_name, last_name,
         second_name, birthday, region_id, src_key
  FROM c_flag WHERE reasons = ''),
e_flag AS (
  SELECT email_id, name, concat_ws(',',
    CASE WHEN name IS NULL THEN 'missing' END,
    CASE WHEN strpos(name, '@') = 0 THEN 'no_at' END,
    CASE WHEN length(name) > 50 THEN 'too_long' END) AS reasons
  FROM crm_email),
w_email AS (SELECT row_number() OVER (ORDER BY email_id) AS id, name, email_id FROM e_flag WHERE reasons = ''),
w_job AS (
  SELECT row_number() OVER (ORDER BY name) AS id, name FROM crm_work_position
  WHERE name IS NOT NULL AND length(name) <= 50),
w_price AS (
  SELECT CAST(i AS BIGINT) AS id, CAST(1000 + {h('price.price', 'i')} % 49000 AS DECIMAL(18,0)) AS price
  FROM range(1, 11) t(i)),
p_src AS (SELECT id AS src_id, name FROM crm_product_type WHERE name IS NOT NULL AND length(name) <= 50),
w_service AS (
  SELECT row_number() OVER (ORDER BY src_id) AS id, name,
         {h('service_type.price_id', 'src_id')} % (SELECT count(*) FROM w_price) + 1 AS price_id
  FROM p_src),
w_source AS (
  SELECT row_number() OVER (ORDER BY name) AS id, name FROM crm_source
  WHERE name IS NOT NULL AND length(name) <= 100),
emp_p AS (
  SELECT e.id AS src_id, e.date_start AS start_text, e.date_end AS end_text, e.last_name, e.second_name,
         {parse_sql('e.date_start')} AS start_ts,
         {missing('e.date_end')} AS end_open,
         CASE WHEN NOT {missing('e.date_end')} THEN {parse_sql('e.date_end')} END AS end_ts,
         we.id AS email_link
  FROM crm_employee e LEFT JOIN w_email we ON we.email_id = e.id),
emp_f AS (
  SELECT *, concat_ws(',',
    CASE WHEN (start_text IS NOT NULL AND start_ts IS NULL) OR (NOT end_open AND end_ts IS NULL) THEN 'bad_time' END,
    CASE WHEN start_text IS NULL OR last_name IS NULL OR second_name IS NULL THEN 'missing' END,
    CASE WHEN email_link IS NULL THEN 'no_email' END,
    CASE WHEN length(last_name) > 50 OR length(second_name) > 50 THEN 'too_long' END) AS reasons
  FROM emp_p),
w_employee AS (
  SELECT row_number() OVER (ORDER BY src_id) AS id, start_ts AS date_start, end_ts AS date_end,
    {h('employee.job_id', 'src_id')} % (SELECT count(*) FROM w_job) + 1 AS job_id,
    email_link AS email_id,
    CASE WHEN right(second_name, 1) IN ('a', 'A', 'а', 'А')
         THEN 'Name' || lpad(CAST({h('employee.first_name', 'src_id')} % 8 + 1 AS VARCHAR), 2, '0')
         ELSE 'Name' || lpad(CAST({h('employee.first_name', 'src_id')} % 12 + 9 AS VARCHAR), 2, '0') END AS first_name,
    last_name, second_name,
    DATE '1985-01-01' + CAST(100 + {h('employee.birthday', 'src_id')} % 3550 AS INTEGER) AS birthday
  FROM emp_f WHERE reasons = ''),
l_latest AS (SELECT * FROM crm_lead QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY extracted_at DESC) = 1),
w_lead AS (
  SELECT row_number() OVER (ORDER BY lead_id) AS lead_id, date_create,
    {h('lead.customer_id', 'lead_id')} % (SELECT count(*) FROM w_customers) + 1 AS customer_id,
    CAST(CASE WHEN lead_id > 0 AND lead_id % 2 = 1 THEN 2 ELSE 1 END AS BIGINT) AS status_id,
    {h('lead.source_id', 'lead_id')} % (SELECT count(*) FROM w_source) + 1 AS source_id,
    lead_id AS src_lead_id
  FROM l_latest WHERE date_create IS NOT NULL),
d_latest AS (SELECT * FROM crm_deal QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY extracted_at DESC) = 1),
d_p AS (
  SELECT deal_id, date_create AS create_text, {parse_sql('date_create')} AS created_ts,
         {missing('date_close')} AS close_open,
         CASE WHEN NOT {missing('date_close')} THEN {parse_sql('date_close')} END AS closed_ts
  FROM d_latest),
q_pool AS (SELECT row_number() OVER (ORDER BY lead_id) AS slot, lead_id FROM w_lead WHERE status_id = 2),
deal_days AS (SELECT DISTINCT CAST(created_ts AS DATE) AS day FROM d_p WHERE created_ts IS NOT NULL),
span AS (SELECT min(day) AS first, max(day) - min(day) + 1 AS days FROM deal_days),
-- Places of a day, and of an employment's start and end, counted in days from the first deal.
employed AS (
  SELECT x.day, e.id AS member, x.day - s.first AS place,
         greatest(CAST(e.date_start AS DATE) - s.first, 0) AS begin_at,
         least(coalesce(CAST(e.date_end AS DATE) - s.first + 1, s.days), s.days) AS end_at
  FROM deal_days x CROSS JOIN span s JOIN w_employee e
    ON CAST(e.date_start AS DATE) <= x.day AND (e.date_end IS NULL OR x.day <= CAST(e.date_end AS DATE))),
-- A day's staff stand in order of the longest calendar block (1, 2, 4... days) around the day that they worked in full.
on_duty AS (
  SELECT day, member, count(*) OVER (PARTITION BY day) AS n,
         row_number() OVER (PARTITION BY day ORDER BY list_max(list_filter([1 << i for i in range(0, 20)],
           lambda size: place - place % size >= begin_at AND place - place % size + size <= end_at)), member) AS slot
  FROM employed),
d_links AS (
  SELECT d.*, q.lead_id AS pick_lead,
         {h('deal.type_id', 'd.deal_id')} % (SELECT count(*) FROM w_service) + 1 AS pick_type,
         o.member AS pick_emp
  FROM d_p d
  LEFT JOIN q_pool q ON q.slot = {h('deal.lead_id', 'd.deal_id')} % (SELECT count(*) FROM q_pool) + 1
  LEFT JOIN (SELECT DISTINCT day, n FROM on_duty) dn ON dn.day = CAST(d.created_ts AS DATE)
  LEFT JOIN on_duty o ON o.day = dn.day AND o.slot = {h('deal.employee_id', 'd.deal_id')} % dn.n + 1),
d_f AS (
  SELECT *, concat_ws(',',
    CASE WHEN (create_text IS NOT NULL AND created_ts IS NULL) OR (NOT close_open AND closed_ts IS NULL) THEN 'bad_time' END,
    CASE WHEN create_text IS NULL OR pick_type IS NULL THEN 'missing' END,
    CASE WHEN created_ts IS NOT NULL AND pick_emp IS NULL THEN 'no_active_employee' END,
    CASE WHEN pick_lead IS NULL THEN 'no_qualified_lead' END) AS reasons
  FROM d_links),
w_deal AS (
  SELECT row_number() OVER (ORDER BY deal_id) AS deal_id, pick_lead AS lead_id, created_ts AS date_create,
         closed_ts AS date_close, pick_type AS type_id,
         CAST(CASE WHEN close_open THEN 4 ELSE 3 END AS BIGINT) AS status_id, pick_emp AS employee_id,
         deal_id AS src_deal_id
  FROM d_f WHERE reasons = ''),
cal_days AS (
  SELECT CAST(d AS DATE) AS created_date
  FROM range(DATE '2020-01-01', CAST(last_day({AS_OF}) AS DATE) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
w_calendar AS (
  SELECT created_date,
    CAST(date_trunc('month', created_date) AS DATE) AS start_month,
    CAST(last_day(created_date) AS DATE) AS end_month,
    CAST(year(created_date) AS INTEGER) AS year,
    CAST(month(created_date) AS INTEGER) AS month,
    CAST(day(created_date) AS INTEGER) AS day,
    strftime(created_date, '%Y-%m') AS month_report,
    ['Январь', 'Февраль', 'Март', 'Апрель', 'Май', 'Июнь', 'Июль', 'Август', 'Сентябрь', 'Октябрь', 'Ноябрь', 'Декабрь'][month(created_date)] AS month_name,
    CAST(quarter(created_date) AS INTEGER) AS quarter,
    CAST(dayofyear(created_date) AS INTEGER) AS day_of_year,
    CAST(floor((dayofyear(created_date) + dayofweek(date_trunc('year', created_date)) + 1 - 2) / 7) + 1 AS INTEGER) AS week,
    CAST(dayofweek(created_date) + 1 AS INTEGER) AS weekday
  FROM cal_days)
"""

BUILD_REGION_SQL = WAREHOUSE_CTES + "SELECT id, name FROM w_region"
BUILD_CUSTOMERS_SQL = WAREHOUSE_CTES + (
    "SELECT id, date_create, first_name, last_name, second_name, birthday, region_id FROM w_customers"
)
BUILD_EMAIL_SQL = WAREHOUSE_CTES + "SELECT id, name FROM w_email"
BUILD_JOB_SQL = WAREHOUSE_CTES + "SELECT id, name FROM w_job"
BUILD_PRICE_SQL = WAREHOUSE_CTES + "SELECT id, price FROM w_price"
BUILD_SERVICE_TYPE_SQL = WAREHOUSE_CTES + "SELECT id, name, price_id FROM w_service"
BUILD_SOURCE_SQL = WAREHOUSE_CTES + "SELECT id, name FROM w_source"
BUILD_STATUS_SQL = """
SELECT * FROM (VALUES (1::BIGINT, 'unqualified', 'Lead'), (2, 'qualified', 'Lead'), (3, 'closed', 'Deal'), (4, 'open', 'Deal')) t(id, name, type)
"""
BUILD_EMPLOYEE_SQL = WAREHOUSE_CTES + (
    "SELECT id, date_start, date_end, job_id, email_id, first_name, last_name, second_name, birthday FROM w_employee"
)
BUILD_LEAD_SQL = WAREHOUSE_CTES + "SELECT lead_id, date_create, customer_id, status_id, source_id FROM w_lead"
BUILD_DEAL_SQL = WAREHOUSE_CTES + (
    "SELECT deal_id, lead_id, date_create, date_close, type_id, status_id, employee_id FROM w_deal"
)
BUILD_CALENDAR_SQL = WAREHOUSE_CTES + "SELECT * FROM w_calendar"

BUILD_WAREHOUSE_SQL = WAREHOUSE_CTES + """
SELECT 'sales.region' AS table_name, (SELECT count(*) FROM w_region) AS accepted, (SELECT count(*) FROM region_rejected) AS rejected
UNION ALL SELECT 'sales.customers', (SELECT count(*) FROM w_customers), (SELECT count(*) FROM c_flag WHERE reasons <> '')
UNION ALL SELECT 'prod.email', (SELECT count(*) FROM w_email), (SELECT count(*) FROM e_flag WHERE reasons <> '')
UNION ALL SELECT 'prod.job', (SELECT count(*) FROM w_job), (SELECT count(*) FROM crm_work_position) - (SELECT count(*) FROM w_job)
UNION ALL SELECT 'sales.price', 10, 0
UNION ALL SELECT 'sales.service_type', (SELECT count(*) FROM w_service), (SELECT count(*) FROM crm_product_type) - (SELECT count(*) FROM w_service)
UNION ALL SELECT 'sales.source', (SELECT count(*) FROM w_source), (SELECT count(*) FROM crm_source) - (SELECT count(*) FROM w_source)
UNION ALL SELECT 'prod.status', 4, 0
UNION ALL SELECT 'prod.employee', (SELECT count(*) FROM w_employee), (SELECT count(*) FROM emp_f WHERE reasons <> '')
UNION ALL SELECT 'sales.lead', (SELECT count(*) FROM w_lead), (SELECT count(*) FROM l_latest WHERE date_create IS NULL)
UNION ALL SELECT 'sales.deal', (SELECT count(*) FROM w_deal), (SELECT count(*) FROM d_f WHERE reasons <> '')
UNION ALL SELECT 'prod.calendar_day', (SELECT count(*) FROM w_calendar), 0
"""

DEAL_DAY_COUNTS = """
, created AS (SELECT CAST(date_create AS DATE) AS d, count(*) AS n FROM w_deal GROUP BY 1)
, closed AS (SELECT CAST(date_close AS DATE) AS d, count(*) AS n FROM w_deal WHERE date_close IS NOT NULL GROUP BY 1)
"""

DAILY_DEAL_CALENDAR_SQL = WAREHOUSE_CTES + DEAL_DAY_COUNTS + """
SELECT c.created_date, c.weekday, coalesce(cr.n, 0) AS deals_created, coalesce(cl.n, 0) AS deals_closed
FROM w_calendar c LEFT JOIN created cr ON cr.d = c.created_date LEFT JOIN closed cl ON cl.d = c.created_date
"""

WEEKLY_DEAL_COUNTS_SQL = WAREHOUSE_CTES + DEAL_DAY_COUNTS + """
SELECT c.year, c.week, min(c.created_date) AS week_start, CAST(count(*) AS INTEGER) AS days, CAST(coalesce(sum(cr.n), 0) AS BIGINT) AS deals
FROM w_calendar c LEFT JOIN created cr ON cr.d = c.created_date GROUP BY c.year, c.week
"""

QUARTERLY_CLOSE_RATE_SQL = WAREHOUSE_CTES + """
SELECT CAST(year(date_create) AS INTEGER) AS year, CAST(quarter(date_create) AS INTEGER) AS quarter, count(*) AS deals,
       count(*) FILTER (WHERE status_id = 3) AS closed_deals,
       CAST(count(*) FILTER (WHERE status_id = 3) AS DOUBLE) / count(*) AS close_rate
FROM w_deal GROUP BY 1, 2
"""

DEAL_CYCLE_TIME_BY_MONTH_SQL = WAREHOUSE_CTES + """
SELECT strftime(date_create, '%Y-%m') AS month_report, count(*) AS closed_deals,
       avg(epoch_us(date_close) - epoch_us(date_create)) / 86400000000.0 AS avg_days,
       min(epoch_us(date_close) - epoch_us(date_create)) / 86400000000.0 AS min_days,
       max(epoch_us(date_close) - epoch_us(date_create)) / 86400000000.0 AS max_days
FROM w_deal WHERE status_id = 3 GROUP BY 1
"""

OPEN_DEAL_AGING_SQL = WAREHOUSE_CTES + f"""
, aged AS (SELECT {AS_OF} - CAST(date_create AS DATE) AS age FROM w_deal WHERE status_id = 4)
, buckets AS (SELECT * FROM (VALUES ('0-30', 0, 30), ('31-90', 31, 90), ('91-180', 91, 180), ('181-365', 181, 365), ('366+', 366, 1000000000)) t(age_bucket, lo, hi))
SELECT b.age_bucket, count(a.age) AS open_deals FROM buckets b LEFT JOIN aged a ON a.age BETWEEN b.lo AND b.hi GROUP BY b.age_bucket
"""

EMPLOYEE_TENURE_SQL = WAREHOUSE_CTES + f"""
SELECT id AS employee_id, CAST(date_start AS DATE) AS start_date, CAST(date_end AS DATE) AS end_date,
       CAST(coalesce(CAST(date_end AS DATE), {AS_OF}) - CAST(date_start AS DATE) + 1 AS INTEGER) AS days_employed
FROM w_employee
"""

MONTHLY_NEW_CUSTOMERS_SQL = WAREHOUSE_CTES + f"""
SELECT strftime({parse_sql('date_create')}, '%Y-%m') AS month_report, count(*) AS customers FROM w_customers GROUP BY 1
"""

DEALS_PER_MONTH_BY_STATUS_SQL = WAREHOUSE_CTES + """
, months AS (SELECT month_report, min(month_name) AS month_name FROM w_calendar GROUP BY 1)
, frame AS (SELECT m.*, s.status_id FROM months m, (VALUES (3::BIGINT), (4::BIGINT)) s(status_id))
, counts AS (SELECT strftime(date_create, '%Y-%m') AS month_report, status_id, count(*) AS n FROM w_deal GROUP BY 1, 2)
SELECT f.month_report, f.month_name, f.status_id, coalesce(c.n, 0) AS deals
FROM frame f LEFT JOIN counts c ON c.month_report = f.month_report AND c.status_id = f.status_id
"""

ACTIVE_HEADCOUNT_PER_DAY_SQL = WAREHOUSE_CTES + """
SELECT c.created_date,
  (SELECT count(*) FROM w_employee e WHERE CAST(e.date_start AS DATE) <= c.created_date
     AND (e.date_end IS NULL OR CAST(e.date_end AS DATE) >= c.created_date)) AS headcount,
  (SELECT count(*) FROM w_employee e WHERE CAST(e.date_start AS DATE) = c.created_date) AS starters,
  (SELECT count(*) FROM w_employee e WHERE CAST(e.date_end AS DATE) = c.created_date) AS leavers
FROM w_calendar c
"""

ELIGIBLE_STAFF_PER_DEAL_SQL = WAREHOUSE_CTES + """
SELECT d.deal_id, CAST(d.created_ts AS DATE) AS created_on,
  (SELECT count(*) FROM w_employee e WHERE CAST(e.date_start AS DATE) <= CAST(d.created_ts AS DATE)
     AND (e.date_end IS NULL OR CAST(d.created_ts AS DATE) <= CAST(e.date_end AS DATE))) AS eligible
FROM d_p d WHERE d.created_ts IS NOT NULL
"""

DEALS_WITHOUT_ACTIVE_EMPLOYEE_SQL = WAREHOUSE_CTES + """
, per_day AS (SELECT CAST(created_ts AS DATE) AS created_on, count(*) AS deals FROM d_p WHERE created_ts IS NOT NULL GROUP BY 1)
SELECT p.created_on, p.deals FROM per_day p
WHERE NOT EXISTS (SELECT 1 FROM w_employee e WHERE CAST(e.date_start AS DATE) <= p.created_on
                    AND (e.date_end IS NULL OR p.created_on <= CAST(e.date_end AS DATE)))
"""

STAFF_BY_GENDER_FLAG_SQL = WAREHOUSE_CTES + """
, flagged AS (SELECT CASE WHEN right(second_name, 1) IN ('a', 'A', 'а', 'А') THEN 1 ELSE 0 END AS flag, first_name FROM w_employee)
SELECT f.flag, count(x.flag) AS employees, count(DISTINCT x.first_name) AS first_names
FROM (VALUES (0), (1)) f(flag) LEFT JOIN flagged x ON x.flag = f.flag GROUP BY f.flag
"""

CUSTOMERS_BY_REGION_SQL = WAREHOUSE_CTES + """
SELECT r.id AS region_id, r.name AS region_name, count(c.id) AS customers
FROM w_region r LEFT JOIN w_customers c ON c.region_id = r.id GROUP BY r.id, r.name
"""

LEAD_SOURCE_FUNNEL_SQL = WAREHOUSE_CTES + """
SELECT s.id AS source_id, s.name AS source_name,
  (SELECT count(*) FROM w_lead l WHERE l.source_id = s.id) AS leads,
  (SELECT count(*) FROM w_lead l WHERE l.source_id = s.id AND l.status_id = 2) AS qualified_leads,
  (SELECT count(*) FROM w_deal d JOIN w_lead l ON l.lead_id = d.lead_id WHERE l.source_id = s.id) AS deals
FROM w_source s
"""

EMPLOYEE_DEAL_LOAD_SQL = WAREHOUSE_CTES + """
SELECT e.id AS employee_id, e.last_name, count(d.deal_id) AS deals,
       count(d.deal_id) FILTER (WHERE d.status_id = 4) AS open_deals,
       count(d.deal_id) FILTER (WHERE d.status_id = 3) AS closed_deals
FROM w_employee e LEFT JOIN w_deal d ON d.employee_id = e.id GROUP BY e.id, e.last_name
"""

DEALS_CREATED_BEFORE_LEAD_SQL = WAREHOUSE_CTES + """
SELECT count(*) AS deals, count(*) FILTER (WHERE d.date_create < l.date_create) AS before_lead,
       CAST(count(*) FILTER (WHERE d.date_create < l.date_create) AS DOUBLE) / count(*) AS share
FROM w_deal d LEFT JOIN w_lead l ON l.lead_id = d.lead_id
"""

SOURCE_MIX_BY_MONTH_SQL = WAREHOUSE_CTES + """
SELECT strftime(date_create, '%Y-%m') AS month_report, source_id, count(*) AS leads FROM w_lead GROUP BY 1, 2
"""

CUSTOMERS_WITH_REPEAT_LEADS_SQL = WAREHOUSE_CTES + """
SELECT customer_id, count(*) AS leads, min(date_create) AS first_lead_at, max(date_create) AS last_lead_at
FROM w_lead GROUP BY customer_id HAVING count(*) >= 2
"""

OPEN_DEALS_ON_DATE_SQL = WAREHOUSE_CTES + """
SELECT employee_id, count(*) AS open_deals FROM w_deal
WHERE CAST(date_create AS DATE) <= DATE '2024-12-31'
  AND (date_close IS NULL OR CAST(date_close AS DATE) > DATE '2024-12-31')
GROUP BY employee_id
"""

REVENUE_BY_SERVICE_MONTH_SQL = WAREHOUSE_CTES + """
SELECT strftime(d.date_close, '%Y-%m') AS month_report, d.type_id, count(*) AS closed_deals,
       CAST(sum(p.price) AS DECIMAL(28,0)) AS revenue
FROM w_deal d JOIN w_service s ON s.id = d.type_id JOIN w_price p ON p.id = s.price_id
WHERE d.status_id = 3 GROUP BY 1, 2
"""

TOP_EMPLOYEES_BY_CLOSED_DEALS_SQL = WAREHOUSE_CTES + """
, per AS (SELECT e.id AS employee_id, count(d.deal_id) FILTER (WHERE d.status_id = 3) AS closed_deals
          FROM w_employee e LEFT JOIN w_deal d ON d.employee_id = e.id GROUP BY e.id)
, ranked AS (SELECT employee_id, closed_deals, CAST(rank() OVER (ORDER BY closed_deals DESC) AS INTEGER) AS rank FROM per)
SELECT * FROM ranked WHERE rank <= 10
"""

REJECTED_ROWS_REPORT_SQL = WAREHOUSE_CTES + """
SELECT 'sales.region' AS table_name, name AS source_key,
       concat_ws(',', CASE WHEN name IS NULL THEN 'missing' END, CASE WHEN length(name) > 100 THEN 'too_long' END) AS reasons
FROM crm_region WHERE name IS NULL OR length(name) > 100
UNION ALL SELECT 'sales.customers', CAST(src_key AS VARCHAR), reasons FROM c_flag WHERE reasons <> ''
UNION ALL SELECT 'prod.email', CAST(email_id AS VARCHAR), reasons FROM e_flag WHERE reasons <> ''
UNION ALL SELECT 'prod.job', name,
       concat_ws(',', CASE WHEN name IS NULL THEN 'missing' END, CASE WHEN length(name) > 50 THEN 'too_long' END)
FROM crm_work_position WHERE name IS NULL OR length(name) > 50
UNION ALL SELECT 'sales.service_type', CAST(id AS VARCHAR),
       concat_ws(',', CASE WHEN name IS NULL THEN 'missing' END, CASE WHEN length(name) > 50 THEN 'too_long' END)
FROM crm_product_type WHERE name IS NULL OR length(name) > 50
UNION ALL SELECT 'sales.source', name,
       concat_ws(',', CASE WHEN name IS NULL THEN 'missing' END, CASE WHEN length(name) > 100 THEN 'too_long' END)
FROM crm_source WHERE name IS NULL OR length(name) > 100
UNION ALL SELECT 'prod.employee', CAST(src_id AS VARCHAR), reasons FROM emp_f WHERE reasons <> ''
UNION ALL SELECT 'sales.lead', CAST(lead_id AS VARCHAR), 'missing' FROM l_latest WHERE date_create IS NULL
UNION ALL SELECT 'sales.deal', CAST(deal_id AS VARCHAR), reasons FROM d_f WHERE reasons <> ''
"""

INDEX_COLUMN_LISTS_SQL = """
SELECT * FROM (VALUES
  ('sales.customers', 'date_create ASC, first_name ASC, last_name ASC, second_name ASC, birthday ASC, region_id'),
  ('prod.employee', 'date_start ASC, date_end ASC, job_id ASC, email_id ASC, first_name ASC, last_name ASC, second_name ASC, birthday'),
  ('sales.lead', 'date_create ASC, customer_id ASC, status_id ASC, source_id'),
  ('sales.deal', 'lead_id ASC, date_create ASC, date_close ASC, type_id ASC, status_id ASC, employee_id'),
  ('prod.calendar_day', 'start_month ASC, end_month ASC, year ASC, month ASC, day')
) t(table_name, column_list)
"""

STAFF_OVERLAP_BY_DAY_SQL = WAREHOUSE_CTES + """
SELECT c.created_date, t.name AS job_title, count(e.id) AS headcount
FROM w_calendar c CROSS JOIN (SELECT DISTINCT name FROM w_job) t
LEFT JOIN (SELECT w_employee.*, w_job.name FROM w_employee JOIN w_job ON w_job.id = job_id) e
  ON e.name = t.name AND CAST(e.date_start AS DATE) <= c.created_date
 AND (e.date_end IS NULL OR CAST(e.date_end AS DATE) >= c.created_date)
GROUP BY ALL
"""

DEAL_CLOSE_CURVE_SQL = WAREHOUSE_CTES + f"""
, spans AS (
  SELECT CAST(date_create AS DATE) AS created, CAST(date_close AS DATE) AS closed FROM w_deal),
lengths AS (
  SELECT coalesce(closed <= {AS_OF}, false) AS ended, CASE WHEN closed <= {AS_OF} THEN closed ELSE {AS_OF} END - created AS days
  FROM spans WHERE created <= {AS_OF} AND (closed IS NULL OR closed >= created)),
steps AS (
  SELECT CAST(days AS INTEGER) AS days, (SELECT count(*) FROM lengths o WHERE o.days >= l.days) AS at_risk, count(*) AS closed
  FROM lengths l WHERE ended GROUP BY days)
SELECT days, at_risk, closed, product(1 - closed / at_risk) OVER (ORDER BY days) AS share_open FROM steps
"""

BUILD_SALES_MART_SQL = WAREHOUSE_CTES + """
SELECT d.deal_id, d.date_create, d.date_close, CASE d.status_id WHEN 3 THEN 'closed' ELSE 'open' END AS status, c.month_report, c.month_name,
       d.lead_id, s.name AS source_name, l.customer_id, r.name AS region_name, d.type_id, t.name AS service_name, p.price, d.employee_id, j.name AS job_title
FROM w_deal d JOIN w_lead l ON l.lead_id = d.lead_id JOIN w_source s ON s.id = l.source_id JOIN w_customers u ON u.id = l.customer_id
JOIN w_region r ON r.id = u.region_id JOIN w_service t ON t.id = d.type_id JOIN w_price p ON p.id = t.price_id
JOIN w_employee e ON e.id = d.employee_id JOIN w_job j ON j.id = e.job_id LEFT JOIN w_calendar c ON c.created_date = CAST(d.date_create AS DATE)
"""

BUILD_CUSTOMER_PROFILE_SQL = WAREHOUSE_CTES + """
, came AS (
  SELECT customer_id, count(*) AS leads, min(date_create) AS first_lead_at, max(date_create) AS last_lead_at,
         string_agg(s.name, ' > ' ORDER BY date_create, lead_id) AS source_path
  FROM w_lead l JOIN w_source s ON s.id = l.source_id GROUP BY customer_id),
bought AS (
  SELECT l.customer_id, count(*) FILTER (WHERE d.status_id = 4) AS open_deals, count(*) FILTER (WHERE d.status_id = 3) AS closed_deals,
         array_to_string(list_sort(list_distinct(list(t.name) FILTER (WHERE d.status_id = 3))), '; ') AS services,
         sum(p.price) FILTER (WHERE d.status_id = 3) AS revenue
  FROM w_deal d JOIN w_lead l ON l.lead_id = d.lead_id JOIN w_service t ON t.id = d.type_id JOIN w_price p ON p.id = t.price_id
  GROUP BY l.customer_id)
SELECT u.id AS customer_id, first_name, last_name, second_name, r.name AS region_name, coalesce(leads, 0) AS leads, first_lead_at, last_lead_at,
       source_path, coalesce(open_deals, 0) AS open_deals, coalesce(closed_deals, 0) AS closed_deals, services,
       CAST(coalesce(revenue, 0) AS DECIMAL(28, 0)) AS revenue
FROM w_customers u JOIN w_region r ON r.id = u.region_id LEFT JOIN came ON came.customer_id = u.id LEFT JOIN bought ON bought.customer_id = u.id
"""

REVENUE_BY_REGION_MONTH_SQL = WAREHOUSE_CTES + """
SELECT strftime(d.date_create, '%Y-%m') AS month_report, r.name AS region_name, count(*) AS closed_deals, CAST(sum(p.price) AS DECIMAL(28, 0)) AS revenue
FROM w_deal d JOIN w_lead l ON l.lead_id = d.lead_id JOIN w_customers u ON u.id = l.customer_id JOIN w_region r ON r.id = u.region_id
JOIN w_service t ON t.id = d.type_id JOIN w_price p ON p.id = t.price_id
WHERE d.status_id = 3 AND year(d.date_create) = 2025 GROUP BY ALL
"""

SOURCE_KEY_MAP_SQL = WAREHOUSE_CTES + """
SELECT 'sales.customers' AS table_name, src_key AS source_key, id AS warehouse_id FROM w_customers
UNION ALL SELECT 'prod.email', email_id, id FROM w_email
UNION ALL SELECT 'sales.service_type', src_id, row_number() OVER (ORDER BY src_id) FROM p_src
UNION ALL SELECT 'prod.employee', src_id, row_number() OVER (ORDER BY src_id) FROM emp_f WHERE reasons = ''
UNION ALL SELECT 'sales.lead', src_lead_id, lead_id FROM w_lead
UNION ALL SELECT 'sales.deal', src_deal_id, deal_id FROM w_deal
"""

MERGE_NAME_VARIANTS_SQL = WAREHOUSE_CTES + """
, listed AS (
  SELECT 'sales.region' AS table_name, id, name FROM w_region UNION ALL SELECT 'prod.job', id, name FROM w_job
  UNION ALL SELECT 'sales.source', id, name FROM w_source),
kept AS (SELECT *, min(id) OVER (PARTITION BY table_name, lower(rtrim(name, ' '))) AS kept_id FROM listed),
used AS (
  SELECT 'sales.region' AS table_name, region_id AS id FROM w_customers UNION ALL SELECT 'prod.job', job_id FROM w_employee
  UNION ALL SELECT 'sales.source', source_id FROM w_lead)
SELECT table_name, id AS old_id, name, kept_id, (SELECT count(*) FROM used u WHERE u.table_name = k.table_name AND u.id = k.id) AS moved_rows
FROM kept k WHERE id <> kept_id
"""

REASSIGN_OPEN_DEALS_SQL = WAREHOUSE_CTES + f"""
, pool AS (
  SELECT id, row_number() OVER (ORDER BY id) AS slot, count(*) OVER () AS n FROM w_employee
  WHERE CAST(date_start AS DATE) <= {AS_OF} AND (date_end IS NULL OR CAST(date_end AS DATE) >= {AS_OF}))
SELECT d.deal_id, d.employee_id AS old_employee_id, CAST(e.date_end AS DATE) AS left_on, p.id AS new_employee_id
FROM w_deal d JOIN w_employee e ON e.id = d.employee_id
LEFT JOIN pool p ON p.slot = {h('deal.reassign.2026-09-30', 'd.deal_id')} % (SELECT count(*) FROM pool) + 1
WHERE d.status_id = 4 AND CAST(e.date_end AS DATE) < {AS_OF}
"""

LATER = "'2025-01-01 00:00:00'"
# The warehouse as it was before the rows that came later.
EARLIER_CTES = (
    WAREHOUSE_CTES.replace("FROM crm_contact", f"FROM (SELECT * FROM crm_contact WHERE date_create < {LATER})")
    .replace("FROM crm_lead", f"FROM (SELECT * FROM crm_lead WHERE extracted_at < {LATER})")
    .replace("FROM crm_deal", f"FROM (SELECT * FROM crm_deal WHERE extracted_at < {LATER})")
)
LOAD_NEXT_EXTRACT_SQL = EARLIER_CTES + f"""
, later_c AS (
  SELECT DISTINCT src_key, date_create, first_name, last_name, second_name FROM crm_contact
  WHERE date_create >= {LATER} AND src_key NOT IN (SELECT src_key FROM w_customers)),
new_c AS (
  SELECT src_key FROM later_c GROUP BY src_key
  HAVING count(*) = 1 AND bool_and(NOT {missing('first_name')} AND NOT {missing('last_name')} AND NOT {missing('second_name')}
    AND greatest(length(date_create), length(first_name), length(last_name), length(second_name)) <= 50)),
later_l AS (
  SELECT * FROM crm_lead WHERE extracted_at >= {LATER} AND lead_id NOT IN (SELECT src_lead_id FROM w_lead)
  QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY extracted_at DESC) = 1),
later_d AS (
  SELECT deal_id, {parse_sql('date_create')} AS created, {missing('date_close')} AS close_open,
         CASE WHEN NOT {missing('date_close')} THEN {parse_sql('date_close')} END AS closed
  FROM (SELECT * FROM crm_deal WHERE extracted_at >= {LATER} QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY extracted_at DESC) = 1)),
readable AS (SELECT * FROM later_d WHERE created IS NOT NULL AND (close_open OR closed IS NOT NULL)),
new_d AS (
  SELECT * FROM readable r WHERE deal_id NOT IN (SELECT src_deal_id FROM w_deal) AND EXISTS (
    SELECT 1 FROM w_employee e WHERE CAST(e.date_start AS DATE) <= CAST(r.created AS DATE)
      AND (e.date_end IS NULL OR CAST(e.date_end AS DATE) >= CAST(r.created AS DATE)))),
moved_d AS (SELECT 1 FROM readable r JOIN w_deal d ON d.src_deal_id = r.deal_id WHERE r.closed IS DISTINCT FROM d.date_close),
counts AS (
  SELECT 'sales.customers' AS table_name, (SELECT count(*) FROM w_customers) AS rows_before, (SELECT count(*) FROM new_c) AS inserted, 0 AS updated
  UNION ALL SELECT 'sales.lead', (SELECT count(*) FROM w_lead), (SELECT count(*) FROM later_l WHERE date_create IS NOT NULL), 0
  UNION ALL SELECT 'sales.deal', (SELECT count(*) FROM w_deal), (SELECT count(*) FROM new_d), (SELECT count(*) FROM moved_d))
SELECT *, rows_before + inserted AS rows_after FROM counts
"""

BUSIEST_DAY_ROSTERS_SQL = WAREHOUSE_CTES + """
, days AS (SELECT CAST(date_create AS DATE) AS day, count(*) AS deals FROM w_deal GROUP BY 1 ORDER BY deals DESC, day LIMIT 20)
SELECT day AS created_date, deals, e.id AS employee_id, e.last_name,
       (SELECT count(*) FROM w_deal d WHERE d.employee_id = e.id AND CAST(d.date_create AS DATE) = day) AS own_deals
FROM days JOIN w_employee e ON CAST(e.date_start AS DATE) <= day AND (e.date_end IS NULL OR CAST(e.date_end AS DATE) >= day)
"""
