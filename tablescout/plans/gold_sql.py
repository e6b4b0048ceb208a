"""DuckDB reference SQL for the queries in ``gold``."""

_PRIMARY_KEYS = {
    "bank_customer": "customer_id",
    "customer_loan": "loan_id",
    "payment": "payment_id",
    "loan_schedule": "schedule_id",
    "card_transaction": "txn_id",
}
_PARENT_TABLES = {
    "customer_loan": "bank_customer",
    "card_transaction": "bank_customer",
    "payment": "customer_loan",
    "loan_schedule": "customer_loan",
}

_PRIMARY_KEY_CHECKS = [
    f"""SELECT '{table}' AS table_name, if({key} IS NULL, 'null_key', 'repeated_key') AS problem,
               '{key}' AS column_name, {key} AS key_value, count(*) AS n_rows
        FROM {table} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"""
    for table, key in _PRIMARY_KEYS.items()
]
_FOREIGN_KEY_CHECKS = [
    f"""SELECT '{table}', 'orphan', '{_PRIMARY_KEYS[parent]}', {_PRIMARY_KEYS[parent]}, count(*)
        FROM {table} ANTI JOIN {parent} USING ({_PRIMARY_KEYS[parent]}) WHERE {_PRIMARY_KEYS[parent]} IS NOT NULL GROUP BY ALL"""
    for table, parent in _PARENT_TABLES.items()
]

GOLD_KEY_CHECKS = " UNION ALL ".join(_PRIMARY_KEY_CHECKS + _FOREIGN_KEY_CHECKS)
