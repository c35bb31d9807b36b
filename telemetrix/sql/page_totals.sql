WITH dp AS (SELECT DISTINCT * FROM pings), pg AS (SELECT *, CASE WHEN url IS NULL OR length(url) - length(replace(url, '/', '')) < 2 THEN 'home'
            WHEN substr(url, strpos(url, '/') + strpos(substr(url, strpos(url, '/') + 1), '/') + 1) = '' THEN 'home'
            WHEN regexp_extract(substr(url, strpos(url, '/') + strpos(substr(url, strpos(url, '/') + 1), '/') + 1), '^[^?/]*') IN ('user', 'nan', '_metrics', 'shop', 'document', 'sito', 'cms', 'site', 'wp2', 'media', 'test', 'wp1', 'news', '2019', 'wp', 'website', 'wordpress', 'web', 'blog', 'xmlrpc.php', 'wp-includes', '2018', 'aws.yml', 'users', 'phpunit', 'phpinfo', 'credentials', 'default', 'main.installer.php', 'docum=', 'config', 'sync', '=', 'favicon.ico', 'HEAD') THEN 'home'
            ELSE regexp_extract(substr(url, strpos(url, '/') + strpos(substr(url, strpos(url, '/') + 1), '/') + 1), '^[^?/]*') END AS page FROM dp)
SELECT page, count(*) AS n_pings, count(DISTINCT user_id) AS n_users FROM pg GROUP BY page
