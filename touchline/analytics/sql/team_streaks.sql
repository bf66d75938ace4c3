SELECT competition, team,
    list_max([length(run) FOR run IN regexp_split_to_array(story, '[DL]')]) AS longest_winning,
    list_max([length(run) FOR run IN string_split(story, 'L')]) AS longest_unbeaten,
    list_max([length(run) FOR run IN regexp_split_to_array(story, '[WD]')]) AS longest_losing,
    length(story) - length(rtrim(story, right(story, 1))) AS current_run,
    right(story, 5) AS last_five
FROM (
    SELECT competition, team, string_agg(outcome, '' ORDER BY match_date, match_id) AS story
    FROM {{team_match_results}}
    GROUP BY competition, team
)
