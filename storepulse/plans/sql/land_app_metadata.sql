SELECT line_no, appId, title, developer, developerId, developerEmail, developerWebsite, genre, genreId, free,
    price, score, ratings, installs, minInstalls, realInstalls, histogram, categories
FROM apps
