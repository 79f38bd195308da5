SELECT line_no, appId, title, developer, score, ratings, realInstalls AS installs, genre, if(free, 0, price) AS price
FROM apps
