"""Named jobs over a data folder: each takes ``(spark, data_dir)`` and returns
the DataFrame it computes.

``data_dir`` holds one Parquet dataset per stored table: ``raw_infobox``,
``raw_results`` and ``event_pages``.  Jobs only plan work; the caller
decides whether to show, write or count the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import analytics as an
from ..operators import credits as cr
from ..operators import event_master as em
from ..operators import quality as qa
from ..operators import staging as st
from ..operators.weighted import RESULT_COLUMNS, expand, weighted_result_metrics
from ..session import stored
from ..sources.raw import read_pages, read_raw
from . import clean, scrape
from .clean import CleanHistory
from .scrape import PageRun
from .warehouse import Warehouse, with_parents


def _wh(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.from_dir(spark, data_dir)


# Columns of the result report that tell who was on which side of a match.
SIDES = ("event_name", "event_year", "match_number", "participant_role", "wrestler_name")
CAREER = (*SIDES, "is_championship_match", "match_duration_seconds")


def _weighted(w: Warehouse, columns: tuple[str, ...] = tuple(RESULT_COLUMNS)) -> DataFrame:
    """These columns of the weighted result report, stored for the job.

    Jobs read it several times (winners against losers, credits against
    main events); stored in the shared folder, the warehouse
    behind it is computed once and the plans stay short.
    """
    w.share(with_parents("report_result_metrics"))
    return stored(weighted_result_metrics(
        w.fact_match_metrics, w.bridge_match_wrestler, w.dim_event, w.dim_match_type, w.dim_title,
        w.dim_wrestler, columns=columns,
    ), "results")


def _reports(w: Warehouse, *names: str, columns: tuple[str, ...] = SIDES) -> list[DataFrame]:
    """The named reports, stored once for jobs that read them several times or beside ``columns`` of the weighted result report."""
    if "report_result_metrics" in names:
        w.share(with_parents("report_result_metrics"))
        w.store("fact_match_metrics")
    w.store(*(name for name in names if name != "report_result_metrics"))
    return [_weighted(w, columns) if name == "report_result_metrics" else w.model(name) for name in names]


# ------------------------------------------------------------------ staging


def stage_raw_infobox(spark, data_dir):
    """Typed event rows parsed from the raw infobox strings."""
    return _wh(spark, data_dir).stage_raw_infobox


def stage_raw_results(spark, data_dir):
    """Typed match rows parsed from the raw result strings."""
    return _wh(spark, data_dir).stage_raw_results


def parse_event_locations(spark, data_dir):
    """Raw city strings with their parsed city, state and country."""
    return st.parse_event_locations(read_raw(spark, data_dir, "raw_infobox"))


def parse_match_outcomes(spark, data_dir):
    """Raw outcome texts with winner, loser, result type and draw flag."""
    return st.parse_match_outcomes(read_raw(spark, data_dir, "raw_results"))


def parse_draw_sides(spark, data_dir):
    """The two sides of every match read as a draw."""
    return st.parse_draw_sides(read_raw(spark, data_dir, "raw_results"))


def parse_stipulations(spark, data_dir):
    """Raw stipulations with match type, title and flags."""
    return st.parse_stipulations(read_raw(spark, data_dir, "raw_results"))


def parse_match_durations(spark, data_dir):
    """Raw match times as whole seconds."""
    return st.parse_match_durations(read_raw(spark, data_dir, "raw_results"))


def staging_rejects(spark, data_dir):
    """Raw rows staging drops, with the reason."""
    return st.staging_rejects(read_raw(spark, data_dir, "raw_infobox"), read_raw(spark, data_dir, "raw_results"))


# --------------------------------------------------------------- the models


def dim_date(spark, data_dir):
    """The calendar dimension."""
    return _wh(spark, data_dir).dim_date


def dim_event(spark, data_dir):
    """The event dimension."""
    return _wh(spark, data_dir).dim_event


def dim_location(spark, data_dir):
    """The location dimension."""
    return _wh(spark, data_dir).dim_location


def dim_venue(spark, data_dir):
    """The venue dimension."""
    return _wh(spark, data_dir).dim_venue


def dim_promotion(spark, data_dir):
    """The promotion dimension."""
    return _wh(spark, data_dir).dim_promotion


def dim_title(spark, data_dir):
    """The title dimension."""
    return _wh(spark, data_dir).dim_title


def dim_match_type(spark, data_dir):
    """The match-type dimension."""
    return _wh(spark, data_dir).dim_match_type


def dim_wrestler(spark, data_dir):
    """The participant dimension."""
    return _wh(spark, data_dir).dim_wrestler


def bridge_match_wrestler(spark, data_dir):
    """Matches linked to their participants by role."""
    return _wh(spark, data_dir).bridge_match_wrestler


def fact_event_metrics(spark, data_dir):
    """The event fact."""
    return _wh(spark, data_dir).fact_event_metrics


def fact_match_metrics(spark, data_dir):
    """The match fact."""
    return _wh(spark, data_dir).fact_match_metrics


def report_event_metrics(spark, data_dir):
    """The event report."""
    return _wh(spark, data_dir).report_event_metrics


def report_match_metrics(spark, data_dir):
    """The match report."""
    return _wh(spark, data_dir).report_match_metrics


def report_result_metrics(spark, data_dir):
    """The result report, expanded from its weighted form."""
    return expand(_weighted(_wh(spark, data_dir)))


# ----------------------------------------------------------------- analytics


def dataset_overview(spark, data_dir):
    """One-row summary of the whole history."""
    return an.dataset_overview(*_reports(_wh(spark, data_dir), "report_match_metrics", "report_event_metrics"))


def event_history(spark, data_dir):
    """Per event year, location and attendance: match and duration figures."""
    w = _wh(spark, data_dir)
    return an.event_history(w.report_match_metrics, w.report_event_metrics)


def matches_with_event_context(spark, data_dir):
    """Matches with their event's attendance, venue and location."""
    w = _wh(spark, data_dir)
    return an.matches_with_event_context(w.report_match_metrics, w.report_event_metrics)


def match_type_summary(spark, data_dir):
    """Per match type: counts and duration figures."""
    return an.match_type_summary(_wh(spark, data_dir).report_match_metrics)


def top_match_types(spark, data_dir):
    """The 15 most common match types, formatted for display."""
    return an.top_match_types(_wh(spark, data_dir).report_match_metrics)


def attendance_by_year(spark, data_dir):
    """Total attendance per year over dated events."""
    return an.attendance_by_year(_wh(spark, data_dir).report_event_metrics)


def duration_by_year(spark, data_dir):
    """Mean match duration per year."""
    return an.duration_by_year(_wh(spark, data_dir).report_match_metrics)


def duration_by_year_and_title(spark, data_dir):
    """Mean minutes per year for title and other matches."""
    return an.duration_by_year_and_title(_wh(spark, data_dir).report_match_metrics)


def duration_histogram(spark, data_dir):
    """Twenty equal-width bins of dated match durations."""
    return an.duration_histogram(_wh(spark, data_dir).report_match_metrics)


def main_events(spark, data_dir):
    """The highest-numbered match of each event."""
    return an.main_events(_wh(spark, data_dir).report_match_metrics)


def match_cards(spark, data_dir):
    """One display card per match."""
    return an.match_cards(*_reports(_wh(spark, data_dir), "report_match_metrics", "report_result_metrics"))


def attendance_extremes(spark, data_dir):
    """Best- and worst-attended events with their main event."""
    return an.attendance_extremes(*_reports(_wh(spark, data_dir), "report_event_metrics", "report_match_metrics", "report_result_metrics"))


def duration_extremes(spark, data_dir):
    """Cards of the longest and the shortest non-zero match."""
    return an.duration_extremes(*_reports(_wh(spark, data_dir), "report_match_metrics", "report_result_metrics"))


def match_type_debuts(spark, data_dir):
    """First match of each kind of match."""
    return an.match_type_debuts(*_reports(_wh(spark, data_dir), "report_match_metrics", "report_result_metrics"))


def attendance_landmarks(spark, data_dir):
    """Latest, highest and lowest years of attendance."""
    return an.attendance_landmarks(attendance_by_year(spark, data_dir))


def duration_landmarks(spark, data_dir):
    """Latest, longest and shortest years of mean duration."""
    return an.duration_landmarks(duration_by_year(spark, data_dir))


def title_duration_landmarks(spark, data_dir):
    """Latest year of the title and non-title duration series."""
    return an.title_duration_landmarks(duration_by_year_and_title(spark, data_dir))


def weekday_attendance(spark, data_dir):
    """Events and mean attendance per weekday."""
    return an.weekday_attendance(_wh(spark, data_dir).report_event_metrics)


def event_card_counts(spark, data_dir):
    """Per event: matches, title matches and titles."""
    return an.event_card_counts(_wh(spark, data_dir).report_match_metrics)


def promotion_year_summary(spark, data_dir):
    """Per promotion and year: events, matches, title matches, mean length."""
    return an.promotion_year_summary(_wh(spark, data_dir).report_match_metrics)


def venue_history(spark, data_dir):
    """Per venue: events, years and attendance."""
    return an.venue_history(_wh(spark, data_dir).report_event_metrics)


def location_attendance(spark, data_dir):
    """Per country and state: events and attendance."""
    return an.location_attendance(_wh(spark, data_dir).report_event_metrics)


# ------------------------------------------------------------------ credits


def participant_credits(spark, data_dir):
    """Result rows expanded to one row per credited name."""
    return expand(cr.weighted_participant_credits(_weighted(_wh(spark, data_dir), tuple(cr.CREDIT_COLUMNS))))


def team_credits(spark, data_dir):
    """Result rows of team sides, crediting the team text."""
    return expand(cr.weighted_team_credits(_weighted(_wh(spark, data_dir), tuple(cr.CREDIT_COLUMNS))))


def career_stats(spark, data_dir):
    """Career record of every credited name."""
    return cr.career_stats(cr.weighted_participant_credits(_weighted(_wh(spark, data_dir), CAREER)))


def top_performers(spark, data_dir):
    """The 20 credited names with most appearances."""
    return cr.top_by_appearances(career_stats(spark, data_dir), 20)


def top_teams(spark, data_dir):
    """The 10 teams with most appearances."""
    careers = cr.career_stats(cr.weighted_team_credits(_weighted(_wh(spark, data_dir), CAREER)))
    return cr.top_by_appearances(careers, 10)


def participant_career_by_year(spark, data_dir):
    """Per credited name and year: appearances and record."""
    return cr.participant_career_by_year(cr.weighted_participant_credits(_weighted(_wh(spark, data_dir), SIDES)))


def debut_cohorts(spark, data_dir):
    """How many names of each debut year appeared again in each later year."""
    return cr.debut_cohorts(participant_career_by_year(spark, data_dir))


def main_event_leaders(spark, data_dir):
    """Per credited name: main events appeared in and won."""
    matches, results = _reports(_wh(spark, data_dir), "report_match_metrics", "report_result_metrics")
    return cr.main_event_leaders(cr.weighted_participant_credits(results), an.main_events(matches))


# ------------------------------------------------------------------ checks


def run_warehouse_checks(spark, data_dir):
    """The 26 declared data checks over the built warehouse."""
    w = _wh(spark, data_dir)
    return qa.run_checks(w.build())


def referential_checks(spark, data_dir):
    """Foreign keys of facts and bridge against their dimensions."""
    w = _wh(spark, data_dir)
    names = {name for child, _, parent in qa.FOREIGN_KEYS for name in (child, parent)}
    w.store(*names - {"dim_date"})
    return qa.referential_checks({name: w.model(name) for name in names})


def domain_checks(spark, data_dir):
    """Values outside their accepted domain, and outcomes whose sides contradict each other."""
    w = _wh(spark, data_dir)
    return qa.domain_checks(w.stage_raw_results, w.dim_match_type, w.bridge_match_wrestler)


def match_type_key_collisions(spark, data_dir):
    """Match-type labels sharing a join form, and types with no label."""
    w = _wh(spark, data_dir)
    return qa.match_type_key_collisions(w.stage_raw_results, w.dim_match_type)


def orphan_matches(spark, data_dir):
    """Staged matches whose event is not in the event dimension."""
    w = _wh(spark, data_dir)
    return qa.orphan_matches(w.stage_raw_results, w.dim_event, w.raw_results)


def standardization_checks(spark, data_dir):
    """Titles, promotions, venues, locations and teams that are written in several ways."""
    from ..operators import standards

    w = _wh(spark, data_dir)
    w.share({"dim_title", "dim_wrestler", "dim_promotion", "dim_venue", "dim_location"})
    aliases = em.promotion_aliases(w.staged("stage_raw_infobox"))
    return standards.standardization_checks(w.dim_title, w.dim_promotion, w.dim_venue, w.dim_location, w.dim_wrestler, aliases)


# ------------------------------------------------------------ clean history


def promotion_aliases(spark, data_dir):
    """Every spelling of a promotion with one label for all that mean the same."""
    return em.promotion_aliases(_wh(spark, data_dir).stage_raw_infobox)


def event_master(spark, data_dir):
    """One record per event with the latest known value of each detail."""
    return CleanHistory.from_dir(spark, data_dir).master


def clean_match_history(spark, data_dir):
    """Every match once, with its event's best-known details; rows without an event go to a table of their own."""
    return clean.write_clean_history(CleanHistory.from_dir(spark, data_dir))


def match_type_trends(spark, data_dir):
    """How often each match type was used in each year."""
    from ..operators import clean_history

    return clean_history.match_type_trends(CleanHistory.from_dir(spark, data_dir).matches)


def participant_profiles(spark, data_dir):
    """One document per performer or team: record, titles and all matches."""
    from ..operators import clean_history

    return clean_history.participant_profiles(CleanHistory.from_dir(spark, data_dir).matches)


def match_row_trace(spark, data_dir):
    """Where each scraped match row was lost, or how many report rows it became."""
    return clean.match_row_trace(_wh(spark, data_dir))


def match_report_changes(spark, data_dir, since=dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)):
    """Rows to add to and to delete from a copy of the match report made before ``since``."""
    return clean.match_report_changes(spark, read_raw(spark, data_dir, "raw_infobox"), read_raw(spark, data_dir, "raw_results"), since)


# ---------------------------------------------------------- page extraction


def _page_run(spark, data_dir) -> PageRun:
    return PageRun(spark, read_pages(spark, data_dir))


def page_elements(spark, data_dir):
    """Positioned elements of every usable stored page."""
    from ..sources.pages import page_elements as shred

    return shred(read_pages(spark, data_dir))


def page_quarantine(spark, data_dir):
    """Stored fetches that cannot be scraped, with the reason."""
    from ..operators import extraction as ex

    return ex.page_quarantine(read_pages(spark, data_dir))


def fetch_history(spark, data_dir):
    """Per page url: fetches, failures, first and last fetch, versions."""
    from ..operators import extraction as ex

    return ex.fetch_history(read_pages(spark, data_dir))


def event_links(spark, data_dir):
    """Qualifying event links found on category pages."""
    return _page_run(spark, data_dir).links


def infobox_pairs(spark, data_dir):
    """Infobox key-value pairs of every linked event-page fetch."""
    from ..operators import extraction as ex

    r = _page_run(spark, data_dir)
    return ex.infobox_pairs(r.elements, r.fetches)


def extract_infobox_table(spark, data_dir):
    """Scrape and write one wide infobox row per linked event-page fetch, with a report of the run."""
    return scrape.scraped_table(spark, data_dir, "infobox")


def extract_results_table(spark, data_dir):
    """Scrape and write the result rows of every linked event-page fetch, with a report of the run."""
    return scrape.scraped_table(spark, data_dir, "results")


def results_header_map(spark, data_dir):
    """Header spellings of results tables and their canonical columns."""
    from ..operators import extraction as ex

    r = _page_run(spark, data_dir)
    return ex.results_header_map(r.pages, r.elements)


def page_event_labels(spark, data_dir):
    """Event label of every linked event-page fetch."""
    from ..operators import extraction as ex

    r = _page_run(spark, data_dir)
    return ex.page_event_labels(r.elements, r.fetches)


# ------------------------------------------------------- history and graphs


def head_to_head(spark, data_dir):
    """Wins each way for every pair of sides that met as winner and loser."""
    from ..operators import history

    return history.head_to_head(_weighted(_wh(spark, data_dir), SIDES))


def win_streaks(spark, data_dir):
    """Longest run of consecutive wins of every side."""
    from ..operators import history

    return history.win_streaks(_weighted(_wh(spark, data_dir), SIDES))


def title_history(spark, data_dir):
    """Per title: matches, events, years and distinct winners."""
    from ..operators import history

    return history.title_history(*_reports(
        _wh(spark, data_dir), "report_match_metrics", "report_result_metrics",
        columns=("title", "is_championship_match", "participant_role", "wrestler_name")))


def title_lineage(spark, data_dir):
    """Reigns of each title through the editions of an event series."""
    from ..operators import history

    return history.title_lineage(_weighted(_wh(spark, data_dir), (*SIDES, "title", "is_championship_match")))


def record_progression(spark, data_dir):
    """Events and matches that broke the attendance and length records of their time."""
    from ..operators import history

    w = _wh(spark, data_dir)
    return history.record_progression(w.report_event_metrics, w.report_match_metrics)


def result_type_by_year(spark, data_dir):
    """Counts and shares of each result type per year."""
    from ..operators import history

    return history.result_type_by_year(_wh(spark, data_dir).stage_raw_results)


def opponent_components(spark, data_dir):
    """Connected circles of sides that shared matches."""
    from ..operators import graph

    return graph.opponent_components(_weighted(_wh(spark, data_dir), SIDES))


def participant_win_rank(spark, data_dir):
    """Random-surfer score over the who-beat-whom graph."""
    from ..operators import graph

    return graph.participant_win_rank(_weighted(_wh(spark, data_dir), SIDES))


# ----------------------------------------------------------- approximations


def approx_participants_by_year(spark, data_dir):
    """Estimated distinct sides per year."""
    from ..operators import approx

    return approx.approx_participants_by_year(_weighted(_wh(spark, data_dir), ("event_year", "wrestler_name")))


def approx_duration_quantiles(spark, data_dir):
    """Approximate duration quartiles and 90th percentile per match type."""
    from ..operators import approx

    return approx.approx_duration_quantiles(_wh(spark, data_dir).report_match_metrics)


def approx_frequent_participants(spark, data_dir):
    """Most frequently credited names with their counts."""
    from ..operators import approx

    return approx.approx_frequent_participants(cr.weighted_participant_credits(_weighted(_wh(spark, data_dir), ("wrestler_name",))))


# ------------------------------------------------------ batches and variants


def merge_scrape_batches(spark, data_dir):
    """Current card of every event, merged and written from new batches of both raw tables."""
    from ..sources.raw import table_path
    from ..streaming import upserts

    return upserts.merge_scrape_batches(spark, table_path(data_dir, "raw_infobox"), table_path(data_dir, "raw_results"))[1]


def scrape_change_log(spark, data_dir):
    """Matches added, removed and edited between consecutive fetches."""
    from ..operators import batches

    return batches.scrape_change_log(read_raw(spark, data_dir, "raw_results"))


def participant_name_variants(spark, data_dir):
    """Names differing only in case, accents, punctuation or spacing."""
    from ..operators import names

    return names.participant_name_variants(_wh(spark, data_dir).dim_wrestler)


def near_duplicate_pages(spark, data_dir):
    """Pairs of stored event pages under different urls with nearly the same text."""
    from ..operators import similarity

    return similarity.near_duplicate_pages(read_pages(spark, data_dir))


# --------------------------------------------------------------- streaming


def scrape_infobox_master(spark, data_dir):
    """All infoboxes in one table whose columns are the keys found in the pages."""
    return scrape.infobox_master(spark, data_dir)


def scrape_results_master(spark, data_dir):
    """Every event page's match card, also where only the Results heading leads to it."""
    return scrape.results_master(spark, data_dir)


def stream_results_upsert(spark, data_dir):
    """Current card per event, from result rows read as a stream."""
    from ..sources.raw import table_path
    from ..streaming import upserts

    return upserts.stream_results_upsert(spark, table_path(data_dir, "raw_results"))


def stream_infobox_upsert(spark, data_dir):
    """Latest infobox row per event label, from infobox rows read as a stream."""
    from ..sources.raw import table_path
    from ..streaming import upserts

    return upserts.stream_infobox_upsert(spark, table_path(data_dir, "raw_infobox"))


def stream_match_type_counts(spark, data_dir):
    """Count of staged matches per match type, from a stream of result rows."""
    from ..sources.raw import table_path
    from ..streaming import upserts

    return upserts.stream_match_type_counts(spark, table_path(data_dir, "raw_results"))


def stream_first_appearances(spark, data_dir):
    """First sighting of every participant name, from a stream of result rows."""
    from ..sources.raw import table_path
    from ..streaming import upserts

    return upserts.stream_first_appearances(spark, table_path(data_dir, "raw_results"))


def stream_page_quarantine(spark, data_dir):
    """Failed page fetches quarantined from a stream of pages."""
    from ..sources.raw import table_path
    from ..streaming import upserts

    return upserts.stream_page_quarantine(spark, table_path(data_dir, "event_pages"))


# ---------------------------------------------------------------- learning


def match_duration_model(spark, data_dir):
    """Predicted length of recent matches, learned from earlier ones."""
    from ..operators import learning

    return learning.match_duration_model(_wh(spark, data_dir).report_match_metrics)


def stipulation_type_classifier(spark, data_dir):
    """A learned match type for held-out and untyped stipulations."""
    from ..operators import learning

    w = _wh(spark, data_dir)
    return learning.stipulation_type_classifier(w.stage_raw_results, w.dim_match_type)


def match_type_clusters(spark, data_dir):
    """Stipulation texts grouped into clusters of similar match types."""
    from ..operators import learning

    return learning.match_type_clusters(_wh(spark, data_dir).stage_raw_results)


def participant_name_resolution(spark, data_dir):
    """Which differently written names stand for the same side."""
    from ..operators import resolution
    from ..operators.dimensions import cleaned_participants

    return resolution.participant_name_resolution(cleaned_participants(_wh(spark, data_dir).stage_raw_results))


# -------------------------------------------------------------- whole runs


def build_event_warehouse(spark, data_dir):
    """Rebuild every model and report its size and publication."""
    from . import build

    return build.build_event_warehouse(spark, data_dir)[0]


def publish_current_warehouse(spark, data_dir):
    """Publish a warehouse of each event's latest fetch; sizes and failed checks per model."""
    from . import build

    return build.publish_current_warehouse(spark, data_dir)


def export_reports_csv(spark, data_dir):
    """Write the reports as CSV folders; the match report read back."""
    from . import build

    return build.export_reports_csv(spark, data_dir)


def export_sorted_models(spark, data_dir):
    """Write the models in presentation order; the match report read back file by file."""
    from . import build

    return build.export_sorted_models(spark, data_dir)


def load_scraped_files(spark, data_dir):
    """Scraped CSV folders loaded as all-string raw tables."""
    from . import build

    return build.load_scraped_files(spark, data_dir)


def event_analytics_report(spark, data_dir):
    """The analytics report over the warehouse, as one long table."""
    from . import build

    return build.event_analytics_report(spark, data_dir)


def card_growth(spark, data_dir):
    """Per event label: card size at its first and last fetch, and at most."""
    from ..operators import batches

    return batches.card_growth(read_raw(spark, data_dir, "raw_results"))


def event_snapshots(spark, data_dir):
    """Every version of each event's details, with its period of validity."""
    from ..operators import snapshots

    return snapshots.event_snapshots(read_raw(spark, data_dir, "raw_infobox"))


def participant_rating_by_year(spark, data_dir):
    """Rating of every side after each year in which it had a rated match."""
    from ..operators import ratings

    return ratings.participant_rating_by_year(_weighted(_wh(spark, data_dir), SIDES))


def history_from_pages(spark, data_dir):
    """Match report of a warehouse scraped, built, checked and published from stored pages."""
    return scrape.history_from_pages(spark, data_dir)


def page_load_audit(spark, data_dir):
    """Per fetch: differences between the matches on the page and the loaded ones."""
    return scrape.page_load_audit(_page_run(spark, data_dir), read_raw(spark, data_dir, "raw_results"))


def scrape_run_report(spark, data_dir):
    """What a scrape did, per event series; failed pages and totals are written beside the scraped table."""
    run = _page_run(spark, data_dir)
    run.write(tables=("results",))
    return scrape.scrape_run_report(run)
