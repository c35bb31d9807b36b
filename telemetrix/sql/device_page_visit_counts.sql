WITH dp AS (SELECT DISTINCT * FROM pings), pg AS (SELECT *, CASE WHEN url IS NULL OR length(url) - length(replace(url, '/', '')) < 2 THEN 'home'
            WHEN substr(url, strpos(url, '/') + strpos(substr(url, strpos(url, '/') + 1), '/') + 1) = '' THEN 'home'
            WHEN regexp_extract(substr(url, strpos(url, '/') + strpos(substr(url, strpos(url, '/') + 1), '/') + 1), '^[^?/]*') IN ('user', 'nan', '_metrics', 'shop', 'document', 'sito', 'cms', 'site', 'wp2', 'media', 'test', 'wp1', 'news', '2019', 'wp', 'website', 'wordpress', 'web', 'blog', 'xmlrpc.php', 'wp-includes', '2018', 'aws.yml', 'users', 'phpunit', 'phpinfo', 'credentials', 'default', 'main.installer.php', 'docum=', 'config', 'sync', '=', 'favicon.ico', 'HEAD') THEN 'home'
            ELSE regexp_extract(substr(url, strpos(url, '/') + strpos(substr(url, strpos(url, '/') + 1), '/') + 1), '^[^?/]*') END AS page FROM dp)
SELECT device, count(*) FILTER (WHERE page = 'app') AS device_page_visit_app,
       count(*) FILTER (WHERE page = 'device') AS device_page_visit_device,
       count(*) FILTER (WHERE page = 'documents') AS device_page_visit_documents,
       count(*) FILTER (WHERE page = 'files') AS device_page_visit_files,
       count(*) FILTER (WHERE page = 'giftcards') AS device_page_visit_giftcards,
       count(*) FILTER (WHERE page = 'gold') AS device_page_visit_gold,
       count(*) FILTER (WHERE page = 'home') AS device_page_visit_home,
       count(*) FILTER (WHERE page = 'payments') AS device_page_visit_payments,
       count(*) FILTER (WHERE page = 'qr') AS device_page_visit_qr,
       count(*) FILTER (WHERE page = 'recharges') AS device_page_visit_recharges,
       count(*) FILTER (WHERE page = 'session') AS device_page_visit_session,
       count(*) FILTER (WHERE page = 'shopping') AS device_page_visit_shopping,
       count(*) FILTER (WHERE page = 'subscriptions') AS device_page_visit_subscriptions,
       count(*) FILTER (WHERE page = 'virtual_cards') AS device_page_visit_virtual_cards,
       count(*) FILTER (WHERE page = 'contacts') AS device_page_visit_contacts,
       count(*) FILTER (WHERE page = 'notifications') AS device_page_visit_notifications,
       count(*) FILTER (WHERE page = 'onboarding') AS device_page_visit_onboarding,
       count(*) FILTER (WHERE page = 'references') AS device_page_visit_references,
       count(*) FILTER (WHERE page = 'referrer') AS device_page_visit_referrer,
       count(*) FILTER (WHERE page = 'repayments') AS device_page_visit_repayments,
       count(*) FILTER (WHERE page = 'service') AS device_page_visit_service,
       count(*) AS device_total_page_visits
FROM pg WHERE device IS NOT NULL GROUP BY device
