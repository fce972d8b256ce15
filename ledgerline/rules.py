"""Business rules as small, replaceable tables: ledger codes, segments and organisation.

Codes are exact text: ``2630`` and ``2630н`` are different lines, and the suffix ``н`` and the
code ``ОМ`` are Cyrillic.
"""

from __future__ import annotations

from dataclasses import dataclass

# Income, revenue and cost lines used by the reports.
INCOME = "210"
SALES_INCOME = "220"
SERVICE_INCOME = "260"
WAGES = "2630"
REVENUE = "60"
FIXED_COSTS = "2580н"
BOOK_PROFIT = "3120н"
NET_PROFIT = "3290"
MARGIN = "ОМ"

# Codes of the two-year trend charts: margin, revenue, fixed costs, book profit, net profit.
TREND_CODES = ("ОМ", "60", "2580н", "3120н", "3290")

# Codes of the cumulative this-year / last-year charts: revenue, fixed costs, profits.
CUMULATIVE_CODES = ("60", "2580н", "3120н", "3290")

# Sheet lines whose repeated rows within a sheet are dropped on ingest.
DEDUP_SHEET_CODES = ("3120н", "3130н", "3140н", "2580н")

# Breakdowns: output column -> ledger code, total first. Parts are reported as they are and need
# not add up to the total.
INCOME_PARTS = {"total": "210", "sales": "220", "service": "260"}
REVENUE_PARTS = {"total": "60", "sales": "70", "service": "110"}
EXPENSE_PARTS = {"total": "2580н", "administration": "2590н", "sales": "2600н",
                 "service": "2610н"}
BOOK_PROFIT_PARTS = {"total": "3120н", "sales": "3130н", "service": "3140н"}
NET_PROFIT_PARTS = {"total": "3290", "sales": "3300", "service": "3310"}
MARGIN_PARTS = {"margin": "ОМ", "vehicles": "НОВДох", "accessories": "1517",
                "insurance": "1512", "used_cars": "1513", "bonus": "1510"}
UNIT_PARTS = {"total": "480", "retail": "розн_ам", "wholesale": "опт_ам", "other": "проч_ам"}
NEW_UNIT_CODES = ("розн_ам", "опт_ам")
PRIVILEGES = "1400"

# Thirteen fixed-cost categories: wages, payroll tax, rent, advertising, security, telecoms,
# production supplies, housekeeping, IT, other, losses, depreciation, extra depreciation.
EXPENSE_CATEGORIES = ("2630", "2630н", "2670", "2710", "2750", "2790", "2830", "2870", "2910",
                      "2950", "2990", "3030", "3080")

# Wage-to-income scopes of the ledger: scope -> (wages code, income code).
WAGE_SCOPES = {"site": ("2630", "210"), "sales": ("2650", "220"), "service": ("2660", "260")}

# Division wage lines, each compared with total income 210.
DIVISION_WAGES = {"administration_pct": "2640", "sales_pct": "2650", "service_pct": "2660"}

# New-car sales income = 220 + 1513 - БуДох - 1420 - 1514; used-car income = 220 - new-car.
NEW_CAR_TERMS = (("220", 1), ("1513", 1), ("БуДох", -1), ("1420", -1), ("1514", -1))

# Service matrix: hour series, revenue lines, income lines and the profit line.
SERVICE_HOURS = ("50", "1800", "40", "30")
SERVICE_REVENUE = ("110", "120", "130", "140", "150", "160", "170", "180", "190", "200", "201")
SERVICE_INCOME_LINES = ("260", "1532", "270", "280", "290", "300", "310", "320", "330", "340",
                        "350", "351")
SERVICE_PROFIT = "3120н"

# Monthly payroll above this gross amount is listed in the high-earner report.
SALARY_LIMIT = 100000

# Supplement and bonus lines, matched case-sensitively inside the position.
SUPPLEMENT_PATTERN = "доплат|бонус"

# Divisions: administration, vehicle sales, service.
DIVISIONS = ("АЦ", "АС", "ТЦ")

# The sixteen usual departments and the division each belongs to.
DEPARTMENT_DIVISION = {
    "АЦ.Рук": "АЦ", "ФО": "АЦ", "АЦ.общ": "АЦ",
    "АС.Рук": "АС", "ОПА": "АС", "АС.общ": "АС", "ОВП": "АС",
    "ТЦ.Рук": "ТЦ", "МЦ": "ТЦ", "ИТР.МЦ": "ТЦ", "КЦ": "ТЦ", "ИТР.КЦ": "ТЦ", "ДО": "ТЦ",
    "ИТР.ДО": "ТЦ", "ОЗЧ": "ТЦ", "ТЦ.общ": "ТЦ",
}
DEPARTMENTS = tuple(DEPARTMENT_DIVISION)


@dataclass(frozen=True)
class Segment:
    """An organisational payroll segment compared with one ledger income line.

    ``income`` is a ledger code, or ``new_car`` / ``used_car`` for the sales-income split. Empty
    ``divisions`` or ``departments`` mean no filter on that field.
    """

    name: str
    income: str
    divisions: tuple[str, ...]
    departments: tuple[str, ...]


# Fourteen payroll-to-income segments. They overlap and do not partition the payroll.
SEGMENTS = (
    Segment("total", "210", (), ()),
    Segment("management", "210", (), ("АЦ.Рук", "АС.Рук", "ТЦ.Рук")),
    Segment("administration", "210", ("АЦ",), ("ФО", "АЦ.общ")),
    Segment("service", "260", ("ТЦ",), ("МЦ", "ИТР.МЦ", "ДО", "ОЗЧ", "КЦ", "ИТР.КЦ")),
    Segment("sales", "220", ("АС",), ("ОПА", "АС.общ", "ОВП")),
    Segment("sales_new", "new_car", ("АС",), ("ОПА",)),
    Segment("sales_used", "used_car", ("АС",), ("ОВП",)),
    Segment("mechanical", "1560", ("ТЦ",), ("МЦ", "ИТР.МЦ")),
    Segment("mechanical_workers", "1560", ("ТЦ",), ("МЦ",)),
    Segment("mechanical_staff", "1560", ("ТЦ",), ("ИТР.МЦ",)),
    Segment("body", "2180", ("ТЦ",), ("КЦ", "ИТР.КЦ")),
    Segment("body_workers", "2180", ("ТЦ",), ("КЦ",)),
    Segment("body_staff", "2180", ("ТЦ",), ("ИТР.КЦ",)),
    Segment("accessories", "2430", ("ТЦ",), ("ДО",)),
)

# Service headcounts: H is division ТЦ; the rest filter by department in any division.
SERVICE_HEADCOUNT_DEPARTMENTS = {
    "mechanical": ("МЦ", "ИТР.МЦ"),
    "body": ("КЦ", "ИТР.КЦ"),
    "accessories": ("ДО", "ИТР.ДО"),
    "mechanical_productive": ("МЦ",),
    "body_productive": ("КЦ",),
}

# Ledger workbooks: file name pattern, year folders and stop words below the region folder.
LEDGER_FILE_PATTERN = r"^P-F_.{4}\.xlsx"
LEDGER_YEARS = (2021, 2022, 2023)
LEDGER_STOP_WORDS = ("_1", "_12", "_SLS", "fin")

# Ledger sheet grid: cell of the code, of the label, and of each month's plan and actual.
LEDGER_CODE_CELL = 0
LEDGER_LABEL_CELL = 2
LEDGER_PLAN_CELLS = (3, 5, 7, 11, 13, 15, 19, 21, 23, 27, 29, 31)
LEDGER_ACTUAL_CELLS = (4, 6, 8, 12, 14, 16, 20, 22, 24, 28, 30, 32)
PLACEHOLDER = "[---]"

# Payroll registers: ``ZP-<entity><MM><YY>`` with an Excel extension, year folders, stop words.
PAYROLL_FILE_PATTERN = r"^ZP-(.+)([0-9]{2})([0-9]{2})\.(xls|xlsx|xlsm|xlsb)$"
PAYROLL_YEARS = (2020, 2021, 2022, 2023)
PAYROLL_STOP_WORDS = (" АС", "_", "Srt", "Тест", "+", "моя")
PAYROLL_SHEET = "Ведом СВОД"
# Register names that are headers or filler rather than people.
PAYROLL_JUNK_NAMES = ("ФИО", "0", "2", "-")

# Register grid cells 1..20, in order.
PAYROLL_AMOUNTS = ("rate_factor", "base_salary", "unpaid_days", "unpaid_amount", "sick_days",
                   "sick_pay", "calculated_pay", "adjustment", "vacation_pay", "gross",
                   "card_salary", "card_bonus", "advance", "fines", "payable")
PAYROLL_CELLS = ("employee_id", "employee_name", "position") + PAYROLL_AMOUNTS + (
    "division", "department")

# Files of the share: ``/mnt/share/<region>/...``, optionally behind a URI scheme such as
# ``file:`` or ``hdfs://host`` as Spark's file listing writes paths.
SHARE_ROOT_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?)?/mnt/share/([^/]+)/(.*)$"

# Headers of the CSV files in which the desktop application kept its ledger and payroll, with the
# column and type that each becomes. The first column of both has no name.
LEDGER_CSV_COLUMNS = {
    "": ("row_id", "long"), "индекс": ("code", "string"), "наименование": ("label", "string"),
    "план": ("plan", "string"), "факт": ("actual", "string"), "месяц": ("month_name", "string"),
    "автоцентр": ("site", "string"), "источник": ("source", "string"), "год": ("year", "int"),
    "месяц_digit": ("month", "int"),
}
PAYROLL_CSV_COLUMNS = {
    "": ("row_id", "long"), "Таб №": ("employee_id", "long"), "ФИО": ("employee_name", "string"),
    "Должность": ("position", "string"), "Коэф от ст": ("rate_factor", "double"),
    "Оклад": ("base_salary", "double"), "Неопл дн": ("unpaid_days", "double"),
    "Неопл руб": ("unpaid_amount", "double"), "БЛ дн": ("sick_days", "double"),
    "БЛ руб": ("sick_pay", "double"), "Рачетная ЗП": ("calculated_pay", "double"),
    "Вычет-Премия": ("adjustment", "double"), "Отпуск": ("vacation_pay", "double"),
    "Всего начислено": ("gross", "double"), "Карта ав-с/зп": ("card_salary", "double"),
    "Карта премия": ("card_bonus", "double"), "Аванс": ("advance", "double"),
    "Штрафы": ("fines", "double"), "К выдаче": ("payable", "double"),
    "Подразделение": ("division", "string"), "Отдел": ("department", "string"),
    "Истоник": ("source", "string"), "Автоцентр": ("entity", "string"), "Год": ("year", "int"),
    "Месяц_1": ("month", "int"),
}
