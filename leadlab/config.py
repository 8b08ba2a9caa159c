"""Defaults of the lead jobs, gathered in one place.

Every job takes these as parameters; the values here are the ones the
original dataset preparation used.
"""

from __future__ import annotations

# Form id of the lead form, compared as text.
LEAD_FORM_ID = "1413"

# Audit rows count as leads when their process instance was created at or
# after this time.
STATE_SINCE = "2021-01-01 00:00:00"

# Closed window of process-instance creation used by the payload search.
SEARCH_WINDOW = ("2021-10-01 00:00:00", "2021-10-15 23:59:59")

# Audit columns that are redundant or personal, dropped by exact name.
AUDIT_DENY = (
    "uuid_",
    "userId",
    "companyId",
    "userName",
    "type_",
    "doneBy",
    "action",
    "field1",
    "field2",
    "field3",
    "field4",
    "field5",
    "data2",
    "spPEProcessId",
    "statusTypeId",
    "spPEProcessStageId",
    "status",
    "nodeId",
    "userIdSupervisor",
    "userIdAgent",
    "spPEClosedStageId",
    "groupId",
)

# Form fields that are personal or redundant, removed from every submission.
FORM_DENY = (
    "msource_1",
    "minisite_url_2",
    "firstName",
    "lastName",
    "full_number_intPhone",
    "intPhone",
    "parentVisitorId",
    "parentUrl",
    "agree_to_terms_of_use_8",
    "country_13",
    "upload_resume_14",
    "userId",
    "emailAddress",
)

# Form field that carries the visitor's e-mail address.
EMAIL_FIELD = "emailAddress"

# Form field that carries the campaign id.
CAMPAIGN_FIELD = "utm_campaign_8"

# Campaign ids that are not real campaigns.
JUNK_CAMPAIGNS = ("Agent", "placeholder", "")

# Campaign labels that mark a lead as organic in the delivered file
# (a null campaign is organic too).
ORGANIC_LABELS = ("Agent", "placeholder")

# Campaigns whose first lead is before this time form the early cohort.
COHORT_CUTOFF = "2021-07-01 00:00:00"

# Base cost per lead of the early and late cohorts, and the relative noise.
COHORT_RATES = {"early": 4.0, "late": 8.0}
SPEND_JITTER = 0.25

# Leads inside this closed range are deleted to leave a gap in the data.
BLACKOUT = ("2021-03-01 00:00:00", "2021-03-31 00:00:00")

# Defect counts: visitor codes set to the sentinel, campaign ids given a
# trailing space, and rows whose dates are blanked.
SENTINEL_ROWS = 5
SENTINEL_VISITOR = 0
SUFFIX_ROWS = 4000
SUFFIX = " "
BLANK_DATE_ROWS = 500

# Visitor codes in the delivered file that stand for "no visitor":
# -1 (no address) and 0 (the damage sentinel).
VISITOR_SENTINELS = (-1, 0)

# Form fields packed into the delivered file's data1 column.
PACKED_FIELDS = (
    "programme_interest_3",
    "study_mode_4",
    "highest_qualification_5",
    "preferred_start_6",
    "enquiry_message_7",
    "utm_campaign_8",
    "utm_source_9",
    "utm_medium_10",
)

# Default seed of the synthetic spend and the defect samples.
DEFAULT_SEED = 2021
