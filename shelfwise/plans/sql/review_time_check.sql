SELECT reviewerID, asin, unixReviewTime, reviewTime FROM reviews
WHERE reviewTime IS NULL
   OR reviewTime <> strftime(make_timestamp(unixReviewTime * 1000000), '%m %d, %Y')
