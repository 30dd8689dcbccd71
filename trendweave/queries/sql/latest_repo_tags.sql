-- uses: latest_repos
SELECT * FROM (SELECT DISTINCT id, lower(unnest(topics)) AS tag FROM latest_repos) WHERE tag <> ''
