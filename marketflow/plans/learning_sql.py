"""DuckDB reference SQL for the policy queries."""


def _is_valid_vector(vector_col: str) -> str:
    return (
        f"len({vector_col}) = 61 AND len([x FOR x IN {vector_col} IF isfinite(x)]) = 61"
    )


def _dense_layer_sql(input_col: str, layer: int) -> str:
    return f"[list_sum([p[1] * p[2] FOR p IN list_zip({input_col}, unit[1])]) + unit[2] FOR unit IN units{layer}]"


def _units(layer: int) -> str:
    weights = f"weights{layer}"
    bias = f"bias{layer}"
    return f"[({weights}[j:-1:len({bias})], {bias}[j]) FOR j IN generate_series(1, len({bias}))] AS units{layer}"


def _q_values_sql(vector_col: str, model_pattern: str) -> str:
    """Return SQL computing Q-values ``q`` for each valid vector and each policy named LIKE ``model_pattern``."""
    return f"""
        SELECT model_name, transition_id, action_code, episode, {_dense_layer_sql("hidden2", 3)} AS q
        FROM (SELECT *, [greatest(x, 0) FOR x IN {_dense_layer_sql("hidden1", 2)}] AS hidden2
              FROM (SELECT *, [greatest(x, 0) FOR x IN {_dense_layer_sql(vector_col, 1)}] AS hidden1
                    FROM (SELECT * FROM replay_memory WHERE {_is_valid_vector(vector_col)})
                    JOIN (SELECT model_name, {_units(1)}, {_units(2)}, {_units(3)} FROM policy_models)
                    ON model_name LIKE '{model_pattern}'))"""


VALID_STEPS = f"""
    SELECT * FROM replay_memory
    WHERE {_is_valid_vector("state_vec")} AND {_is_valid_vector("next_state_vec")}
      AND isfinite(reward) AND action_code IN (0, 1, 2)"""

_TARGETS_CTE = f"""
    goals AS (
        SELECT steps.*, list_max(q) AS next_value,
               CASE WHEN is_done THEN reward ELSE reward + 0.95 * next_value END AS target_value
        FROM ({VALID_STEPS}) AS steps JOIN ({_q_values_sql("next_state_vec", "target")}) USING (transition_id))"""

Q_VALUES = f"""
    SELECT transition_id, q[1] AS q_hold, q[2] AS q_buy, q[3] AS q_sell
    FROM replay_memory LEFT JOIN ({_q_values_sql("state_vec", "online")}) USING (transition_id)"""

GREEDY_ACTION = f"""
    SELECT model_name, transition_id, list_position(q, list_max(q)) - 1 AS greedy_code, list_max(q) AS best_value,
           greedy_code IS NOT DISTINCT FROM action_code AS matches_logged
    FROM ({_q_values_sql("state_vec", "%")})"""

BELLMAN_TARGETS = f"WITH {_TARGETS_CTE} SELECT transition_id, reward, is_done, next_value, target_value FROM goals"

TD_LOSS = f"""
    WITH {_TARGETS_CTE},
    errors AS (
        SELECT agent_id, goals.episode, q[goals.action_code + 1] - target_value AS miss
        FROM goals JOIN ({_q_values_sql("state_vec", "online")}) USING (transition_id))
    SELECT agent_id, episode, count(*) AS n_rows, avg(miss * miss / 3) AS mean_loss, max(abs(miss)) AS max_abs_error
    FROM errors GROUP BY ALL"""

EPSILON_SCHEDULE = """
    SELECT episode, pow(0.995::DOUBLE, least(episode - 1, 919)) AS epsilon_acting,
           pow(0.995::DOUBLE, least(episode, 919)) AS epsilon_reported,
           count(*) FILTER (action_code = 0) AS n_hold, count(*) FILTER (action_code = 1) AS n_buy,
           count(*) FILTER (action_code = 2) AS n_sell, count(*) - n_hold - n_buy - n_sell AS n_other
    FROM agent_actions GROUP BY episode"""

RECENT_TRANSITIONS = """
    SELECT transition_id, agent_id, episode, idx, action_code, is_done,
           row_number() OVER (PARTITION BY agent_id ORDER BY episode DESC, idx DESC, transition_id DESC)::INT AS recency
    FROM replay_memory QUALIFY recency <= 10000"""

DISCOUNTED_RETURNS = """
    WITH kept AS (
        SELECT agent_id, episode, idx, is_done, CASE WHEN isfinite(reward) THEN reward ELSE 0 END AS reward
        FROM replay_memory QUALIFY transition_id = max(transition_id) OVER (PARTITION BY agent_id, episode, idx)),
    placed AS (
        SELECT *, row_number() OVER ordered AS place, sum(is_done::INT) OVER ordered - is_done::INT AS ends_before
        FROM kept WINDOW ordered AS (PARTITION BY agent_id, episode ORDER BY idx))
    SELECT agent_id, episode, step.idx,
           sum(later.reward * pow(0.95::DOUBLE, later.place - step.place)) AS discounted_return
    FROM placed AS step JOIN placed AS later USING (agent_id, episode, ends_before)
    WHERE later.place >= step.place GROUP BY ALL"""
