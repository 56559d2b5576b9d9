"""Small employee feeds of made-up people."""

import datetime as dt

from stewardry.sources import tables

PERSON = {
    "full_name": "Ann Lee", "department": "Sales", "job_title": "Analyst", "hire_date": dt.date(2020, 1, 1), "performance_rating": "Good",
    "experience_years": 3, "status": "Active", "work_mode": "Remote", "salary": 100, "year": 2020, "country": "Fermo", "city": "Unsan",
    "age": 30, "job_level": "Mid",
}


def feed(spark, folder, *rows):
    """Add records of (id, month and day of extraction, values that differ from the usual person's) to a folder's feed."""
    full = [{**PERSON, "employee_id": i, "extracted_at": dt.datetime(2026, *day), **own} for i, day, own in rows]
    frame = spark.createDataFrame([tuple(r[c] for c in tables.HR_RAW.names) for r in full], tables.HR_RAW)
    frame.coalesce(1).write.mode("append").parquet(tables.table_path(str(folder), "hr_raw"))
    return str(folder)


def rows(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())
