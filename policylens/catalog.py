"""Batch queries by name, for the command line.

Every entry is a function of (spark, tables_folder) returning a DataFrame.
"""

from __future__ import annotations

from policylens.plans import audits, cleaning, cohorts, estimates, growth, history, models, outputs, quoted, records, restrictions, steps, stored, timeline

BATCH_QUERIES = {
    fn.__name__: fn
    for fn in (
        cohorts.top10_control_states,
        cohorts.top10_lockdown_states,
        cohorts.full_state_ranking,
        cohorts.state_counts_text,
        cohorts.ranking_text,
        cohorts.cohort_counts_by_state,
        cohorts.states_in_both_cohorts,
        cohorts.cohort_distinct_days,
        cohorts.rows_per_country,
        cohorts.top_states_per_country,
        cohorts.cohort_balance_by_month,
        steps.filter_country_rows,
        steps.filter_well_formed_rows,
        steps.filter_lockdown_rows,
        steps.filter_control_rows,
        steps.project_state_date,
        steps.project_measures,
        steps.control_counts,
        steps.sorted_control_counts,
        steps.top_control_states,
        audits.level_pair_matrix,
        audits.indicator_level_counts,
        audits.level_value_audit,
        audits.date_stamp_audit,
        audits.field_count_profile,
        audits.duplicate_lines,
        audits.quote_split_disagreements,
        audits.approx_distinct_lines,
        audits.export_lag_profile,
        audits.cohort_counts_by_export_day,
        timeline.monthly_lockdown_counts,
        timeline.lockdown_date_range,
        timeline.lockdown_episodes,
        timeline.longest_lockdown_streak,
        timeline.approx_episode_length_quantiles,
        timeline.date_coverage_gaps,
        timeline.weekly_state_max_levels,
        timeline.same_day_cohort_sizes,
        timeline.current_cohort_day_counts,
        timeline.cohort_state_month_matrix,
        timeline.lockdown_overlap_with_state,
        timeline.approx_distinct_dates_per_state,
        estimates.approx_top_control_states,
        estimates.sampled_state_counts,
        records.top10_control_states_rows,
        records.conflicting_records,
        records.school_level_changes,
        records.level_transition_rates,
        records.stationary_level_distribution,
        records.notes_top_terms,
        records.notes_term_trends,
        history.daily_policy_panel,
        growth.cohort_case_growth,
        growth.matched_control_regions,
        cleaning.note_source_links,
        restrictions.restriction_survival,
        restrictions.restriction_sequences,
        restrictions.restriction_phases,
        records.level_spell_lengths,
        records.export_revision_churn,
        records.strict_measure_periods,
        quoted.top10_control_states_quoted,
        stored.read_cohort_states,
        stored.read_state_counts,
        stored.rank_stored_counts,
        stored.count_run_quarantine,
        outputs.parse_policy_lines,
        models.state_profile_clusters,
    )
}

# Queries that store a result; they take an output folder as third argument.
STORING_QUERIES = {
    fn.__name__: fn
    for fn in (
        outputs.both_cohorts_one_pass,
        outputs.cohort_partitioned_export,
        outputs.line_quarantine,
        cleaning.clean_policy_table,
        quoted.quoted_csv_policy_table,
        records.latest_policy_upsert,
        history.policy_version_history,
        models.stay_home_level_model,
        models.notes_level_model,
    )
}
