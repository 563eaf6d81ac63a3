"""Each job against its cross-check SQL, on the scaled tables and on the odd rows."""

import os

import pytest
from crosscheck import assert_same_rows

from recordsmith.plans import applications as apps

CASES = [
    (apps.align_applicant_exports, apps.ALIGNED_APPLICANT_LINES_SQL),
    (apps.dedupe_applicant_lines, apps.DISTINCT_APPLICANT_LINES_SQL),
    (apps.rename_applicant_headers, apps.RENAMED_APPLICANT_LINES_SQL),
    (apps.nullify_undefined, apps.NULLIFIED_APPLICANT_LINES_SQL),
    (apps.normalize_issuer, apps.UPPER_CASE_ISSUERS_SQL),
    (apps.clean_employment_flag, apps.EMPLOYMENT_FLAGS_SQL),
    (apps.recode_country, apps.COUNTRIES_SQL),
    (apps.title_case_addresses, apps.TITLE_CASED_ADDRESSES_SQL),
    (apps.zero_pad_postcodes, apps.PADDED_POSTCODES_SQL),
    (apps.validate_application_dates, apps.VALIDATED_DATE_TEXTS_SQL),
    (apps.clean_application_dates, apps.CLEAN_DATES_SQL),
    (apps.parse_termination_datetime, apps.TERMINATION_TIMES_SQL),
    (apps.application_quality_report, apps.EXPORT_QUALITY_SQL),
    (apps.applicant_stage_counts, apps.STAGE_FUNNEL_SQL),
    (apps.quarantine_application_rows, apps.QUARANTINED_LINES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_crosscheck_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same_rows(job(spark, tables), tables, sql)
