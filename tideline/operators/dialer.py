"""Reports over call-centre export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.clean import parse_timestamp, utc_date
from tideline.sources.dialer import object_lines

ATTEMPT_SCHEMA = ("AttemptId bigint, CampaignId bigint, CallStart string, "
                  "TalkSeconds string, IsAnswered string")
CAMPAIGN_SCHEMA = "CampaignId bigint, Name string"
CAMPAIGN_CUSTOMER_SCHEMA = ("CampaignCustomerId bigint, CampaignId bigint, CustomerId bigint, "
                            "StatusId bigint, Priority bigint, UpdatedAt string")


def _folder_rows(lines: DataFrame, folder: str, schema: str, keep=()) -> DataFrame:
    rows = object_lines(lines).where(F.col("folder") == F.lit(folder))
    return rows.select(*keep, F.from_json("line", schema).alias("j")).select(*keep, "j.*")


def attempts_by_campaign_day(lines: DataFrame) -> DataFrame:
    """Attempts, answered calls, talk time and answer rate per call day and campaign.

    An attempt sent more than once counts once (any copy). Campaign names come from the
    Campaign reference folder, a small dimension joined by id.
    """
    attempts = _folder_rows(lines, "AttemptsRawData", ATTEMPT_SCHEMA)
    one = (attempts.where(F.col("AttemptId").isNotNull()).groupBy("AttemptId")
           .agg(F.first(F.struct("CampaignId", "CallStart", "TalkSeconds", "IsAnswered")).alias("a"))
           .select("AttemptId", "a.*"))
    typed = one.select(
        utc_date(parse_timestamp(F.col("CallStart"))).alias("call_date"),
        F.col("CampaignId").alias("campaign_id"),
        (F.lower(F.col("IsAnswered")) == "true").alias("answered"),
        F.regexp_replace("TalkSeconds", ",", ".").try_cast("double").alias("talk"))
    per_day = typed.groupBy("call_date", "campaign_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.coalesce("answered", F.lit(False))).alias("answered"),
        F.sum("talk").alias("talk_seconds"))
    names = (_folder_rows(lines, "Campaign", CAMPAIGN_SCHEMA).groupBy("CampaignId")
             .agg(F.first("Name").alias("campaign_name")))
    out = per_day.join(names, per_day["campaign_id"] == names["CampaignId"], "left")
    return out.select("call_date", "campaign_id", "campaign_name", "attempts", "answered",
                      "talk_seconds", (F.col("answered") / F.col("attempts")).alias("answer_rate"))


def campaign_customer_latest(lines: DataFrame) -> DataFrame:
    """Newest export of each campaign-customer record, with how many lines it had.

    Newest is the greatest UpdatedAt, then file path, then line number; `max_by` keeps it
    a map-side-combinable aggregate.
    """
    rows = _folder_rows(lines, "CampaignCustomer", CAMPAIGN_CUSTOMER_SCHEMA, keep=["file_path", "line_no"])
    rows = rows.where(F.col("CampaignCustomerId").isNotNull())
    order = F.struct(parse_timestamp(F.col("UpdatedAt")).alias("t"), "file_path", "line_no")
    latest = rows.groupBy("CampaignCustomerId").agg(
        F.max_by(F.struct("CampaignId", "CustomerId", "StatusId", "Priority", "UpdatedAt"), order).alias("r"),
        F.count(F.lit(1)).alias("versions"))
    return latest.select(F.col("CampaignCustomerId").alias("campaign_customer_id"),
                         F.col("r.CampaignId").alias("campaign_id"),
                         F.col("r.CustomerId").alias("customer_id"),
                         F.col("r.StatusId").alias("status_id"), F.col("r.Priority").alias("priority"),
                         parse_timestamp(F.col("r.UpdatedAt")).alias("updated_at"), "versions")


BILLING_SCHEMA = "CallId bigint, AttemptId bigint, BilledSeconds string, Cost string, CallDate string"


def _number(text):
    """A number sent as a JSON number or as text with a decimal comma."""
    return F.regexp_replace(text, ",", ".").try_cast("double")


def billing_vs_talk(lines: DataFrame) -> DataFrame:
    """Per call day and campaign: attempts, billed attempts, talk and billed seconds, cost,
    and bills whose attempt is missing from the attempt exports.

    Resent copies count once: attempts are reduced to one row per AttemptId and bills to
    one per CallId; an attempt's bills (it can have several) are summed before the
    full outer join on AttemptId, whose keys are then unique on both sides.
    """
    attempts = (_folder_rows(lines, "AttemptsRawData", ATTEMPT_SCHEMA).where(F.col("AttemptId").isNotNull())
                .groupBy("AttemptId").agg(F.first(F.struct("CampaignId", "CallStart", "TalkSeconds")).alias("a")))
    one_bill = (_folder_rows(lines, "PbxBillingData", BILLING_SCHEMA).where(F.col("CallId").isNotNull())
                .groupBy("CallId").agg(F.first(F.struct("AttemptId", "BilledSeconds", "Cost", "CallDate")).alias("b"))
                .select("b.*").where(F.col("AttemptId").isNotNull()))
    bills = one_bill.groupBy(F.col("AttemptId").alias("_bill_attempt")).agg(
        F.sum(_number(F.col("BilledSeconds"))).alias("billed"), F.sum(_number(F.col("Cost"))).alias("cost"),
        F.min(F.col("CallDate").try_cast("date")).alias("bill_date"))
    joined = attempts.join(bills, attempts["AttemptId"] == bills["_bill_attempt"], "full")
    day = F.coalesce(utc_date(parse_timestamp(F.col("a.CallStart"))), F.col("bill_date"))
    rows = joined.select(day.alias("call_date"), F.col("a.CampaignId").alias("campaign_id"),
                         F.col("AttemptId").isNotNull().alias("has_attempt"),
                         F.col("_bill_attempt").isNotNull().alias("has_bill"),
                         _number(F.col("a.TalkSeconds")).alias("talk"), "billed", "cost")
    return rows.groupBy("call_date", "campaign_id").agg(
        F.count_if("has_attempt").alias("attempts"),
        F.count_if(F.col("has_attempt") & F.col("has_bill")).alias("billed_attempts"),
        F.sum("talk").alias("talk_seconds"), F.sum("billed").alias("billed_seconds"),
        F.sum("cost").alias("cost"), F.count_if(~F.col("has_attempt")).alias("bills_without_attempt"))


AGENT_STATE_SCHEMA = "AgentStateId bigint, AgentId bigint, StatusId bigint, StateStart string, DurationSeconds string"
STATUS_SCHEMA = "Id bigint, Description string"


def agent_occupancy(lines: DataFrame) -> DataFrame:
    """Time each agent spent in each state per day, with the state's name and day share.

    State records sent more than once count once. A status name comes from the newest
    delivery of the status reference folder. The day share divides by the agent's total
    for the day, a window over at most one row per state of that agent-day.
    """
    from pyspark.sql import Window
    states = (_folder_rows(lines, "AgentStateRawData", AGENT_STATE_SCHEMA)
              .where(F.col("AgentStateId").isNotNull()).groupBy("AgentStateId")
              .agg(F.first(F.struct("AgentId", "StatusId", "StateStart", "DurationSeconds")).alias("s"))
              .select("s.*"))
    names = (_folder_rows(lines, "Info_AgentStatus", STATUS_SCHEMA, keep=["file_path", "line_no"])
             .where(F.col("Id").isNotNull()).groupBy("Id")
             .agg(F.max_by("Description", F.struct("file_path", "line_no")).alias("status")))
    per_state = (states.select(utc_date(parse_timestamp(F.col("StateStart"))).alias("state_date"),
                               F.col("AgentId").alias("agent_id"), "StatusId",
                               _number(F.col("DurationSeconds")).alias("seconds"))
                 .groupBy("state_date", "agent_id", "StatusId")
                 .agg(F.count(F.lit(1)).alias("states"), F.sum("seconds").alias("seconds")))
    named = per_state.join(names, per_state["StatusId"] == names["Id"], "left")
    day = Window.partitionBy("state_date", "agent_id")
    return named.select("state_date", "agent_id", F.col("StatusId").alias("status_id"), "status", "states",
                        "seconds", (F.col("seconds") / F.sum("seconds").over(day)).alias("day_share"))


LOGIN_SCHEMA = "LoginId bigint, AgentId bigint, LoginTime string, LogoutTime string"


def agent_logged_time(lines: DataFrame) -> DataFrame:
    """Per agent and day of login: logins, logged-in seconds, seconds in agent states and
    the difference (time logged in but in no recorded state).

    Logins and states sent more than once count once (by LoginId / AgentStateId); a login
    without a logout adds no seconds. Both sides are aggregated to one row per agent-day
    before a full outer join on (day, agent).
    """
    from tideline.functions.clean import seconds_between
    logins = (_folder_rows(lines, "LoginRawData", LOGIN_SCHEMA).where(F.col("LoginId").isNotNull())
              .groupBy("LoginId").agg(F.first(F.struct("AgentId", "LoginTime", "LogoutTime")).alias("l"))
              .select("l.*"))
    start, end = parse_timestamp(F.col("LoginTime")), parse_timestamp(F.col("LogoutTime"))
    logged = (logins.groupBy(utc_date(start).alias("day"), F.col("AgentId").alias("agent"))
              .agg(F.count(F.lit(1)).alias("logins"), F.sum(seconds_between(start, end)).alias("logged_seconds")))
    states = (_folder_rows(lines, "AgentStateRawData", AGENT_STATE_SCHEMA).where(F.col("AgentStateId").isNotNull())
              .groupBy("AgentStateId").agg(F.first(F.struct("AgentId", "StateStart", "DurationSeconds")).alias("s"))
              .select("s.*"))
    in_states = (states.groupBy(utc_date(parse_timestamp(F.col("StateStart"))).alias("_day"),
                                F.col("AgentId").alias("_agent"))
                 .agg(F.sum(_number(F.col("DurationSeconds"))).alias("state_seconds")))
    joined = logged.join(in_states, (logged["day"].eqNullSafe(in_states["_day"]))
                         & (logged["agent"].eqNullSafe(in_states["_agent"])), "full")
    logged_s = F.coalesce("logged_seconds", F.lit(0.0))
    state_s = F.coalesce("state_seconds", F.lit(0.0))
    return joined.select(F.coalesce("day", "_day").alias("login_date"), F.coalesce("agent", "_agent").alias("agent_id"),
                         F.coalesce("logins", F.lit(0)).cast("bigint").alias("logins"),
                         logged_s.alias("logged_seconds"), state_s.alias("state_seconds"),
                         (logged_s - state_s).alias("unaccounted_seconds"))
