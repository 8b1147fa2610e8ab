-- Analysis extract of the typed interaction table: the 53 analysis columns,
-- in rater, then partner order (a scorecard without a partner sorts last).
SELECT
    IID
    , AGE
    , GENDER
    , COLLEGE_SAT_SCORE
    , INCOME_ZIP_CODE
    , GOAL
    , DATE_FREQUENCY
    , GO_OUT
    , EXPECT_HAPPY
    , EXPECT_MATCHES
    , ESTIMATED_MATCHES
    , SATISFACTION
    , ATTRACTIVE_LOOKING
    , AMBITIOUS_LOOKING
    , FUN_LOOKING
    , INTELLIGENT_LOOKING
    , SHARED_INTERESTS_LOOKING
    , SINCERE_LOOKING
    , ATTRACTIVE_SAME
    , AMBITIOUS_SAME
    , FUN_SAME
    , INTELLIGENT_SAME
    , SHARED_INTERESTS_SAME
    , SINCERE_SAME
    , ATTRACTIVE_OPPOSITE
    , AMBITIOUS_OPPOSITE
    , FUN_OPPOSITE
    , INTELLIGENT_OPPOSITE
    , SHARED_INTERESTS_OPPOSITE
    , SINCERE_OPPOSITE
    , ATTRACTIVE_YOURSELF
    , AMBITIOUS_YOURSELF
    , FUN_YOURSELF
    , INTELLIGENT_YOURSELF
    , SINCERE_YOURSELF
    , ATTRACTIVE_OTHERS
    , AMBITIOUS_OTHERS
    , FUN_OTHERS
    , INTELLIGENT_OTHERS
    , SINCERE_OTHERS
    , DECISION
    , ATTRACTIVE
    , AMBITIOUS
    , FUN
    , INTELLIGENT
    , SHARED_INTERESTS
    , SINCERE
    , LIKE_PARTNER
    , PROB
    , PID
    , MATCH_FLAG
    , INT_CORR
    , SAMERACE
FROM TYPED_INTERACTIONS
ORDER BY IID, PID NULLS LAST;
