SELECT id, run_date FROM (FROM github_repos EXCEPT ALL FROM github_repos_previous)
UNION SELECT id, run_date FROM (FROM github_repos_previous EXCEPT ALL FROM github_repos)
